"""Classifiers on dense features, built from Spark ML stages."""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import PCA, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from prepmill.functions.columns import named
from prepmill.operators.sizing import task_count
from prepmill.operators.tables.encoding import PercentileBuckets
from prepmill.sources.tables import local_table
from prepmill.workspace import materialize, snapshot

_CELLS_PER_TASK = 6000


def fit_pca_logistic(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    n_components: int | None = None,
    l2: float = 1.0,
) -> PipelineModel:
    """Fit PCA followed by logistic regression, with the `l2` penalty relative to the summed loss.

    The pipeline includes preprocessing and label decoding, so it maps raw columns to a string `prediction` and a
    `probabilities` vector in both batch and streaming queries.
    """
    indexer = StringIndexer(
        inputCol=label, outputCol="_label", stringOrderType="alphabetAsc"
    ).fit(train)
    classifier = LogisticRegression(
        featuresCol="_components",
        labelCol="_label",
        predictionCol="_class",
        probabilityCol="probabilities",
        regParam=l2 / train.count(),
        standardization=False,
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="_features"),
        PCA(
            k=n_components or len(features),
            inputCol="_features",
            outputCol="_components",
        ),
        classifier,
        IndexToString(inputCol="_class", outputCol="prediction", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train))


def as_repository_row(
    spark: SparkSession, pipeline: PipelineModel, name: str, version: str
) -> DataFrame:
    """Convert a `fit_pca_logistic` pipeline to a linear model entry that can be served from a model repository."""
    assembler, pca, classifier, decoder = pipeline.stages
    weights = (classifier.coefficientMatrix.toArray() @ pca.pc.toArray().T).tolist()
    bias = classifier.interceptVector.toArray().tolist()
    if len(bias) == 1:
        # For binary classification, Spark fits only the second class's margin relative to the first.
        weights = [[0.0] * len(weights[0]), *weights]
        bias = [0.0, *bias]
    entry = (
        name,
        version,
        "linear",
        assembler.getInputCols(),
        decoder.getLabels(),
        bias,
        weights,
    )
    schema = """name string, version string, kind string, features array<string>, classes array<string>,
        bias array<double>, weights array<array<double>>"""
    return local_table(spark, [entry], schema)


@dataclass(frozen=True)
class BoostedTrees:
    """A binary gradient-boosted tree classifier that splits only at percentile bucket boundaries."""

    buckets: PercentileBuckets
    trees: GBTClassificationModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of the positive class (label 1)."""
        features_df = df.withColumn(
            "features",
            array_to_vector(array(*map(self.buckets.bucket, self.buckets.edges))),
        )
        probability = vector_to_array("probability")[1].alias("probability")
        return self.trees.transform(features_df).select(
            *map(named, df.columns), probability
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.save(f"{path}/trees")
        self.buckets.save(spark, f"{path}/buckets.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(
            PercentileBuckets.load(spark, f"{path}/buckets.json"),
            GBTClassificationModel.load(f"{path}/trees"),
        )


class BucketedRows:
    """Training data aggregated to one weighted row per combination of feature buckets and label.

    The trees use no other information, so the hundreds of boosting passes scan this aggregate, not the full table.
    """

    def __init__(
        self, train: DataFrame, features: Sequence[str], label: str, buckets: int = 100
    ):
        self.buckets = PercentileBuckets.fit(train, features, buckets, approximate=True)
        self._max_bins = buckets
        bucketed = array(*map(self.buckets.bucket, features)).alias("buckets")
        counts_df = materialize(
            train.groupBy(bucketed, named(label).cast("double").alias("label")).count()
        )
        n_groups, self.count = counts_df.selectExpr(
            "count(*)", "nvl(sum(count), 0)"
        ).collect()[0]
        counts_df = counts_df.repartition(
            min(1 + n_groups // _CELLS_PER_TASK, task_count(counts_df))
        )
        self._cells = snapshot(
            counts_df.select(
                "label", "count", array_to_vector("buckets").alias("features")
            )
        )

    def fit(
        self,
        n_trees: int = 100,
        max_depth: int = 6,
        learning_rate: float = 0.1,
        seed: int = 0,
    ) -> BoostedTrees:
        booster = GBTClassifier(
            weightCol="count",
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=learning_rate,
            maxBins=self._max_bins,
            seed=seed,
        )
        return BoostedTrees(self.buckets, booster.fit(self._cells))


@dataclass(frozen=True)
class HyperparameterRange:
    """A linear or log-scale search range for one hyperparameter. Values are integers if both bounds are integers."""

    low: float
    high: float
    log_scale: bool = False

    def at(self, fraction: float) -> float:
        if self.log_scale:
            value = self.low * math.exp(fraction * math.log(self.high / self.low))
        else:
            value = self.low + fraction * (self.high - self.low)
        return (
            round(value)
            if isinstance(self.low, int) and isinstance(self.high, int)
            else value
        )


def search_hyperparameters(
    spark: SparkSession,
    search_space: Mapping[str, HyperparameterRange],
    evaluate: Callable[..., float],
    n_trials: int,
    parallelism: int = 4,
    seed: int = 0,
) -> list[tuple[dict[str, float], float]]:
    """Run trials as concurrent Spark jobs and return `(params, evaluate(**params))` for each.

    Uses Latin hypercube sampling: each range is split into one stratum per trial, and each stratum is sampled once.
    """
    rng = random.Random(seed)
    strata = {name: rng.sample(range(n_trials), n_trials) for name in search_space}
    trial_params = [
        {
            name: bounds.at((strata[name][trial] + rng.random()) / n_trials)
            for name, bounds in search_space.items()
        }
        for trial in range(n_trials)
    ]
    with ThreadPool(parallelism) as pool:
        scores = pool.map(
            inheritable_thread_target(spark)(lambda params: evaluate(**params)),
            trial_params,
        )
    return list(zip(trial_params, scores))
