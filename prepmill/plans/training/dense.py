"""Train models on dense features and rating factors. Rows whose id is a multiple of five are held out for testing."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col
from pyspark.sql.types import IntegerType

from prepmill.functions.arrays import argmax, softmax
from prepmill.functions.columns import columns_of_type
from prepmill.operators.metrics.supervised import (
    binary_summary,
    classification_summary,
    regression_summary,
)
from prepmill.operators.models.networks import DenseNetwork, DenseRegressor
from prepmill.operators.models.training import (
    BucketedRows,
    HyperparameterRange,
    fit_pca_logistic,
    search_hyperparameters,
)
from prepmill.operators.ratings.factorization import RatingFactors
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.tables.splitting import split_by_modulo
from prepmill.operators.vision.images import standardize_image
from prepmill.plans.inputs import THUMBNAIL, read_valid_thumbnails
from prepmill.sources.metric_log import log_metrics, summary_to_metrics
from prepmill.sources.results import report
from prepmill.sources.tables import local_table, read_table
from prepmill.workspace import materialize, scratch_path, write_and_reload

_AIR_FEATURES = ["yearbuilt", "overallcond", "overallqual", "grlivarea"]
_KITCHEN_FEATURES = [
    "overallqual",
    "yearbuilt",
    "yearremodadd",
    "grlivarea",
    "fullbath",
    "garagecars",
]
_PHOTO_CLASSES = 10
BOOSTING_RANGES = {
    "learning_rate": HyperparameterRange(0.01, 0.1, log_scale=True),
    "n_trees": HyperparameterRange(8, 64),
}


def train_text_label_classifier(
    train: DataFrame, test: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Fit PCA and logistic regression on the string `label`, save and reload the pipeline, and score the test set."""
    fit_pca_logistic(train, features, "label").save(f"{output}/model")
    scored = PipelineModel.load(f"{output}/model").transform(test)
    scored = scored.select(
        *test.columns,
        "prediction",
        array_max(vector_to_array("probabilities")).alias("probability"),
    )
    report(
        scored.selectExpr("count(*) AS n", "avg(int(prediction = label)) AS accuracy"),
        f"{output}/evaluation.json",
    )
    return scored


def train_tree_classifier(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    output: str,
    n_trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Fit boosted trees on the 0/1 `label`, save the model, log test metrics and return the test probabilities."""
    model = BucketedRows(train, features, "label").fit(
        n_trees, max_depth, learning_rate
    )
    model.save(train.sparkSession, f"{output}/model")
    scored = write_and_reload(model.predict(test), f"{output}/predictions")
    summary = binary_summary(scored, col("label") == 1, col("probability"))
    log_metrics(summary_to_metrics(summary, n_trees), f"{output}/metric_log")
    return scored


def tune_tree_classifier(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    n_trials: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Search `BOOSTING_RANGES` and return each trial's validation accuracy. Ties for `best` go to the first trial."""
    spark = train.sparkSession
    bucketed_rows = BucketedRows(train, features, "label")

    def evaluate_accuracy(**params: float) -> float | None:
        scored = bucketed_rows.fit(**params, seed=seed).predict(validation)
        return scored.selectExpr("avg(int(int(probability > 0.5) = label))").first()[0]

    results = search_hyperparameters(
        spark, BOOSTING_RANGES, evaluate_accuracy, n_trials, seed=seed
    )
    best_trial = max(range(n_trials), key=lambda trial: results[trial][1] or 0)
    n_validation = validation.count()
    trial_rows = [
        (
            trial,
            *params.values(),
            bucketed_rows.count,
            n_validation,
            score,
            trial == best_trial,
        )
        for trial, (params, score) in enumerate(results)
    ]
    schema = """trial_no int, learning_rate double, n_trees int, n_train bigint, n_validation bigint,
        accuracy double, best boolean"""
    return local_table(spark, trial_rows, schema)


def train_network_classifier(
    train: DataFrame, test: DataFrame, layers: Sequence[int], output: str
) -> DataFrame:
    """Fit a dense network to predict `class_id` from each `image_id`'s `image` array, save it and score the test set."""
    network = DenseNetwork.fit(
        train, "image_id", col("image"), col("class_id"), list(layers)
    )
    network.save(train.sparkSession, f"{output}/model.json")
    scored = write_and_reload(
        test.withColumn("logits", network.outputs(col("image"))).drop("image"),
        f"{output}/predictions",
    )
    report(
        classification_summary(scored, "class_id", "logits"),
        f"{output}/evaluation.json",
    )
    logits = col("logits")
    return scored.withColumns(
        {"probabilities": softmax(logits), "prediction": argmax(logits)}
    ).drop("logits")


def train_network_regressor(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    output: str,
    key: str = "id",
) -> DataFrame:
    """Fit a dense network on standardized features, save it with the scaling statistics, and score the test set."""
    model = DenseRegressor.fit(train, key, features, label)
    model.save(train.sparkSession, f"{output}/model.json")
    scored = write_and_reload(
        test.select(key, label, model.prediction().alias("prediction")),
        f"{output}/predictions",
    )
    summary = regression_summary(scored, label, "prediction")
    report(summary.withColumn("mse", col("rmse") ** 2), f"{output}/evaluation.json")
    return scored


def train_factor_model(
    train: DataFrame, test: DataFrame, output: str, rank: int = 64
) -> DataFrame:
    """Factorize the training ratings, save the factors, report test metrics and return the test predictions."""
    scored = write_and_reload(
        RatingFactors.fit(train, f"{output}/model", rank).predict(test),
        f"{output}/predictions",
    )
    report(
        regression_summary(scored, "rating", "prediction"), f"{output}/evaluation.json"
    )
    return scored


def _train_test_split(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return rows.where(split_by_modulo(key) == "train"), rows.where(
        split_by_modulo(key) == "test"
    )


def _load_house_splits(
    spark: SparkSession, data_dir: str, label: str, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    complete_rows = (
        read_table(spark, data_dir, "dwellings")
        .selectExpr("id", f"{label} AS label", *features)
        .dropna()
    )
    return _train_test_split(materialize(complete_rows.distinct()), "id")


def _load_central_air_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_house_splits(
        spark,
        data_dir,
        "CASE centralair WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END",
        _AIR_FEATURES,
    )


def train_pca_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a PCA and logistic regression pipeline and predict the kitchen quality of each test house."""
    train, test = _load_house_splits(spark, data_dir, "kitchenqual", _KITCHEN_FEATURES)
    scored = train_text_label_classifier(
        train, test, _KITCHEN_FEATURES, scratch_path(spark, "kitchens")
    )
    return scored.drop(*_KITCHEN_FEATURES)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 boosted trees and predict the probability that each test house has central air."""
    train, test = _load_central_air_splits(spark, data_dir)
    return train_tree_classifier(
        train, test, _AIR_FEATURES, scratch_path(spark, "air")
    ).drop(*_AIR_FEATURES)


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the learning rate and tree count of the central-air classifier over four trials."""
    return tune_tree_classifier(
        *_load_central_air_splits(spark, data_dir), _AIR_FEATURES
    )


def train_photo_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with one hidden layer and predict class probabilities for each test photo."""
    labelled = repartition_if_small(
        read_valid_thumbnails(spark, data_dir).where("class_id IS NOT NULL")
    )
    images = labelled.select(
        "image_id",
        "class_id",
        standardize_image(col("pixels"), THUMBNAIL).alias("image"),
    )
    layers = (THUMBNAIL.size, THUMBNAIL.size // 4, _PHOTO_CLASSES)
    return train_network_classifier(
        *_train_test_split(images, "image_id"),
        layers,
        scratch_path(spark, "photo-network"),
    )


def train_price_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network with two hidden layers on all integer features and predict the price of each test house."""
    sold_houses = read_table(spark, data_dir, "dwellings").where(
        "saleprice IS NOT NULL"
    )
    features = [
        name
        for name in columns_of_type(sold_houses, IntegerType)
        if name != "saleprice"
    ]
    train, test = _train_test_split(
        materialize(sold_houses.select("id", "saleprice", *features).distinct()), "id"
    )
    return train_network_regressor(
        train, test, features, "saleprice", scratch_path(spark, "prices")
    )


def train_rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 64 latent factors per user and movie and predict each test rating."""
    ratings = (
        read_table(spark, data_dir, "ratings")
        .where("rating IS NOT NULL")
        .drop("rated_at")
    )
    return train_factor_model(
        *_train_test_split(ratings, "line_id"), scratch_path(spark, "factors")
    )
