"""Tests for sampling and splitting: exactness guarantees, statistical tolerances and reproducibility."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from prepmill.operators.tables import sampling, splitting
from prepmill.plans.tables import sampling as samples
from tests.support import (
    assert_count_near_mean,
    assert_same_rows,
    group_by_key,
    records,
)


@pytest.fixture(scope="module")
def ratings(data):
    return sorted(data.rows("ratings"), key=lambda row: row.line_id)


def _copies(rows, key) -> Counter:
    return Counter(
        {
            name: sum(row.copies for row in group)
            for name, group in group_by_key(rows, key).items()
        }
    )


def test_epochs_are_uncorrelated_permutations(spark, data, ratings):
    rows = sorted(
        records(samples.shuffle_epoch_batches(spark, data.path)),
        key=lambda row: (row.epoch, row.line_id),
    )
    assert all(
        (row.batch_no, row.shard) == (row.position // 128, row.position % 10)
        for row in rows
    )
    positions = np.array([row.position for row in rows]).reshape(2, len(ratings))
    assert (np.sort(positions) == np.arange(len(ratings))).all()
    assert np.abs(
        np.corrcoef([*positions, np.arange(len(ratings))]) - np.eye(3)
    ).max() < 6 / math.sqrt(len(ratings))


def test_cell_budget(spark, data, ratings):
    rows_by_mode = group_by_key(
        records(samples.sample_cell_budget(spark, data.path)), lambda row: row.mode
    )
    assert sorted(row.line_id for row in rows_by_mode["limit"]) == [
        row.line_id for row in ratings[:20_000]
    ]
    assert_count_near_mean(sum(row.copies for row in rows_by_mode["random"]), 20_000)


def test_budget_is_capped_and_small_tables_are_not_downsampled(spark):
    wide_df = spark.range(120_000).selectExpr("id", *(f"0 AS c{i}" for i in range(99)))
    assert (
        sampling.sample_to_budget(wide_df, ["id"], 10**12, "limit").count() == 100_000
    )
    assert_same_rows(
        sampling.sample_to_budget(spark.range(3), ["id"], 3, "random"),
        [(0, 1), (1, 1), (2, 1)],
    )


def test_systematic_sample(spark, data, ratings):
    rows = records(samples.sample_systematic(spark, data.path))
    step = len(ratings) // 1000
    start = min(row.position for row in rows)
    assert 0 <= start < step
    positions = enumerate(range(start, start + 1000 * step, step))
    assert_same_rows(
        rows,
        [
            (i, pos, ratings[pos].line_id, ratings[pos].user_id, ratings[pos].movie_id)
            for i, pos in positions
        ],
    )
    with pytest.raises(ValueError, match="cannot take 4 of 3"):
        sampling.sample_systematically(spark.range(3), ["id"], 4)


def test_samples_same_fraction_from_each_stratum(spark, data, ratings):
    sample_counts = _copies(
        records(samples.sample_stratified_ratio(spark, data.path)),
        lambda row: (row.replacement, row.rating),
    )
    for rating, size in Counter(row.rating for row in ratings).items():
        assert_count_near_mean(sample_counts[False, rating], size / 10)
        assert_count_near_mean(sample_counts[True, rating], size / 10)


def test_exact_stratum_sizes(spark, data, ratings):
    rows = records(samples.sample_stratified_exact(spark, data.path))
    strata = group_by_key(ratings, lambda row: row.user_id)
    first_half_ids = {
        row.line_id for group in strata.values() for row in group[: len(group) // 2]
    }
    for mode, mode_rows in group_by_key(rows, lambda row: row.mode).items():
        target_sizes = {
            user: math.ceil(len(group) / 4) if mode == "share" else min(5, len(group))
            for user, group in strata.items()
        }
        assert _copies(mode_rows, lambda row: row.user_id) == target_sizes
        assert (max(row.copies for row in mode_rows) > 1) == (mode == "replace")
        expected = sum(
            target_sizes[user] * (len(group) // 2) / len(group)
            for user, group in strata.items()
        )
        assert_count_near_mean(
            sum(row.copies for row in mode_rows if row.line_id in first_half_ids),
            expected,
        )


def test_cluster_sampling_keeps_all_rows_of_sampled_clusters(spark, data, ratings):
    rows = records(samples.sample_clusters(spark, data.path))
    sampled_users = {row.user_id for row in rows}
    assert len(sampled_users) == math.ceil(len({row.user_id for row in ratings}) / 4)
    assert sorted(row.line_id for row in rows) == [
        row.line_id for row in ratings if row.user_id in sampled_users
    ]


def test_class_rebalancing(spark, data, ratings):
    class_sizes = Counter(row.rating for row in ratings)
    counts = _copies(
        records(samples.rebalance_classes(spark, data.path)),
        lambda row: (row.method, row.rating),
    )
    assert_count_near_mean(counts["up", 1.0], class_sizes[3.0])
    assert_count_near_mean(counts["down", 3.0], class_sizes[1.0])
    assert (
        counts["up", 3.0],
        counts["down", 1.0],
        counts["up", 5.0],
        counts["up", None],
    ) == (
        class_sizes[3.0],
        class_sizes[1.0],
        class_sizes[5.0],
        0,
    )


@pytest.mark.parametrize(
    "sample",
    [
        lambda df: sampling.expand_copies(
            sampling.sample_fraction(df, ["id"], 0.7, replacement=True)
        ),
        lambda df: sampling.StratifiedSampler(df, ["kind"], ["id"]).sample(
            0.1, replacement=True
        ),
        lambda df: sampling.sample_groups(df, ["kind"], 0.5),
        lambda df: splitting.shuffle_epochs(df, ["id"], 1, 7, 2, drop_remainder=True),
    ],
)
def test_sampling_is_independent_of_partitioning_and_row_order(spark, sample):
    df = spark.range(300).selectExpr("id", "nullif(id % 4, 0) AS kind")
    assert_same_rows(
        sample(df.coalesce(1)), sample(df.orderBy(desc("id")).repartition(7))
    )


@pytest.mark.parametrize(
    ("rows", "round_down", "train"),
    [(0, False, 0), (1, False, 1), (1, True, 0), (50_002, False, 40_002)],
)
def test_exact_split(spark, rows, round_down, train):
    df = spark.range(rows)
    assert (
        df.where(
            splitting.split_exactly(df, ["id"], round_down=round_down) == "train"
        ).count()
        == train
    )


def test_split_by_ranges_and_filter_groups_by_size(spark):
    df = spark.range(10).selectExpr("id", "int(sqrt(id)) AS kind")
    splits_df = splitting.split_by_ranges(
        df, [desc("id")], {"train": (0, 2), "eval": (1, 2)}
    ).drop("kind")
    assert_same_rows(splits_df, [(9, "train"), (8, "train"), (8, "eval"), (7, "eval")])
    assert [
        row.id for row in sampling.filter_groups_by_size(df, ["kind"], 2, 4).collect()
    ] == [1, 2, 3]
