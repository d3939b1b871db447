"""Tests for model training: exact solutions on small problems and holdout accuracy on the largest sample dataset."""

import numpy as np
import pytest
from pyspark.sql.functions import expr
from prepmill.operators.models.networks import DenseNetwork, DenseRegressor
from prepmill.operators.models.requests import RequestRouter
from prepmill.operators.models.stored import ModelRepository
from prepmill.operators.models.training import (
    HyperparameterRange,
    as_repository_row,
    fit_pca_logistic,
    search_hyperparameters,
)
from prepmill.plans.features.ads import ad_features_build
from prepmill.plans.features.census import census_features_build
from prepmill.plans.features.comments import comment_features_build
from prepmill.plans.training import dense
from prepmill.sources.tables import local_table, read_table
from tests.support import Tables, assert_same_rows, records


@pytest.fixture(scope="module")
def large(samples):
    return Tables(samples / "sf0.1")


def _train_test_split_sql(table: str, key: str, condition: str) -> str:
    return f"SELECT DISTINCT {key}, if({key} % 5 = 0, 'test', 'train') AS split FROM {table} WHERE {condition}"


_NOT_NULL_FILTER_TEMPLATE = (
    "yearbuilt + overallqual + grlivarea + {} IS NOT NULL AND {}"
)
CENTRAL_AIR_SPLIT_SQL = _train_test_split_sql(
    "dwellings",
    "id",
    _NOT_NULL_FILTER_TEMPLATE.format("overallcond", "centralair IN ('Y', 'N')"),
)
KITCHEN_SPLIT_SQL = _train_test_split_sql(
    "dwellings",
    "id",
    _NOT_NULL_FILTER_TEMPLATE.format(
        "yearremodadd + fullbath + garagecars", "kitchenqual NOTNULL"
    ),
)


@pytest.fixture
def trained(spark, large, monkeypatch):
    """Return a runner that checks a training query fits on exactly the train split and returns the held-out rows."""

    def run(query, fit, rows, tables=large, fit_key=None):
        fit_inputs, original_fit = [], getattr(*fit)
        monkeypatch.setattr(
            *fit,
            lambda train_df, *args, **kwargs: fit_inputs.append(train_df)
            or original_fit(train_df, *args, **kwargs),
        )
        result = query(spark, tables.path)
        rows = records(
            tables.sql(rows) if isinstance(rows, str) else rows(spark, tables.path)
        )
        (train_df,), key = fit_inputs, result.columns[0]
        for df, key_col, is_train in (
            (train_df, fit_key or key, True),
            (result, key, False),
        ):
            expected = sorted(
                row[key_col] for row in rows if (row.split == "train") == is_train
            )
            assert sorted(df.select(key_col).toArrow()[0].to_pylist()) == expected
        return result

    return run


def _normalized_rmse(predictions_df, label_col: str) -> float:
    return predictions_df.selectExpr(
        f"sqrt(avg(pow(prediction - {label_col}, 2))) / stddev_pop({label_col})"
    ).first()[0]


def test_price_regressor_beats_mean_baseline(trained):
    split_sql = _train_test_split_sql("dwellings", "id", "saleprice IS NOT NULL")
    _, prices, predicted = np.transpose(
        trained(
            dense.train_price_regressor, (DenseRegressor, "fit"), split_sql
        ).collect()
    )
    assert (
        np.abs(predicted - prices).mean()
        <= 0.65 * np.abs(prices - prices.mean()).mean()
    )


def test_dense_network_is_invariant_to_test_labels_and_partitioning(
    spark, data, tmp_path
):
    corrupted_labels = expr("if(image_id % 5 = 0, 9 - class_id, class_id)")
    photos_df = read_table(spark, data.path, "photos").withColumn(
        "class_id", corrupted_labels
    )
    photos_df.repartition(11).write.parquet(f"{tmp_path}/photos.parquet")
    assert_same_rows(
        *(
            dense.train_photo_dense(spark, path).drop("class_id")
            for path in (data.path, str(tmp_path))
        )
    )


def test_kitchen_classifier_meets_accuracy_threshold(trained):
    rows = records(
        trained(
            dense.train_pca_logistic, (dense, "fit_pca_logistic"), KITCHEN_SPLIT_SQL
        )
    )
    assert np.mean([row.prediction == row.label for row in rows]) >= 0.68


def test_reloaded_pipeline_matches_fitted_pipeline(spark, tmp_path):
    df = spark.range(0, 30, 1, 1).selectExpr(
        "id", "id % 7 AS noise", "array('', 'b', 'C')[int(id / 10)] AS label"
    )
    fitted_df = fit_pca_logistic(df, ["id", "noise"], "label").transform(df)
    reloaded_df = dense.train_text_label_classifier(
        df, df, ["id", "noise"], str(tmp_path)
    )
    expected = [
        (row.id, row.noise, row.label, row.label, float(max(row.probabilities)))
        for row in fitted_df.collect()
    ]
    assert_same_rows(reloaded_df, expected)


@pytest.mark.parametrize("classes", [2, 3])
def test_trained_pipeline_serves_requests(spark, classes):
    train_df = spark.range(0, 30, 1, 1).selectExpr(
        "id % 7 AS noise", "id", f"string(id * {classes} div 30) AS label"
    )
    entry = as_repository_row(
        spark, fit_pca_logistic(train_df, ["noise", "id"], "label"), "thirds", "1"
    )
    request = (1, "thirds", '{"instances": [[3, 2], [3, 17], [3, 28]]}')
    requests_df = local_table(
        spark, [request], "request_id bigint, model string, body string"
    )
    assert RequestRouter(ModelRepository(entry)).answer(
        requests_df
    ).first().predictions == ["0", "1", str(classes - 1)]


def test_photo_classifier_meets_accuracy_threshold(trained):
    split_sql = _train_test_split_sql(
        "photos", "image_id", "class_id IS NOT NULL AND octet_length(pixels) = 192"
    )
    rows = records(trained(dense.train_photo_dense, (DenseNetwork, "fit"), split_sql))
    assert all(
        sum(row.probabilities) == pytest.approx(1)
        and np.argmax(row.probabilities) == row.prediction
        for row in rows
    )
    assert np.mean([row.prediction == row.class_id for row in rows]) >= 0.8


def test_tuning_reports_every_trial(spark, data):
    rows = records(dense.tune_boosted_trees(spark, data.path))
    assert len({(row.learning_rate, row.n_trees) for row in rows}) == 4
    assert all(
        0.01 <= row.learning_rate <= 0.1 and 8 <= row.n_trees <= 64 for row in rows
    )
    assert [row for row in rows if row.best] == [
        max(rows, key=lambda row: row.accuracy)
    ]
    assert max(row.accuracy for row in rows) >= 0.76


def test_log_scale_search_is_stratified_and_reproducible(spark):
    args = (
        spark,
        {"rate": HyperparameterRange(1e-4, 1.0, log_scale=True)},
        lambda rate: int(np.log10(rate)),
        4,
    )
    assert sorted(score for _, score in search_hyperparameters(*args)) == [
        -3,
        -2,
        -1,
        0,
    ]
    assert (
        search_hyperparameters(*args)
        == search_hyperparameters(*args)
        != search_hyperparameters(*args, seed=1)
    )


def _make_wide_rows(spark):
    """Return a DataFrame with 300,000 distinct features, enough to span several blocks."""
    keys_expr = (
        "transform(sequence(0, 499), at -> (id * 251 + at) % 300000 * 7 - 1000) AS keys"
    )
    return spark.range(1200, numPartitions=2).selectExpr(
        "id", "double(pmod(xxhash64(id), 2)) AS y", keys_expr
    )
