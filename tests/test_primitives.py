"""Tests for ordering, lookups, quantiles and the workspace, using skewed data where one key has a third of the rows."""

import random
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from prepmill.operators.lookups import ListLookup, join_lookup
from prepmill.operators.ordering import (
    number_rows,
    running_totals,
    top_k,
    with_predecessors,
)
from prepmill.operators.quantiles import column_quantiles
from prepmill.operators.sizing import measure_bytes
from prepmill.sources import files
from prepmill.sources.tables import local_table
from prepmill.workspace import materialize, get_shared_folder
from tests.support import assert_same_rows, group_by_key, get_executed_plan

_RANDOM = random.Random(1)
ROWS = [
    (
        key,
        "hot" if key % 3 == 0 else _RANDOM.choice([None, *"abcdefg"]),
        _RANDOM.randrange(-5, 50),
    )
    for key in range(900)
]
GROUPS = group_by_key(ROWS, lambda row: row[1])


@pytest.fixture
def skewed(spark):
    return local_table(
        spark, ROWS, "key bigint, grp string, weight bigint"
    ).repartition(5)


def test_number_rows_follows_sort_order(skewed):
    numbered_df, count = number_rows(skewed, [desc("weight"), "key"])
    assert count == len(ROWS)
    assert len(numbered_df.inputFiles()) > 1
    assert_same_rows(
        numbered_df,
        [
            (*row, i)
            for i, row in enumerate(sorted(ROWS, key=lambda row: (-row[2], row[0])))
        ],
    )


def test_number_rows_handles_unordered_and_empty_input(skewed):
    assert sorted(row.position for row in number_rows(skewed).rows.collect()) == list(
        range(len(ROWS))
    )
    assert number_rows(skewed.where("key < 0"), ["key"]).count == 0


@pytest.mark.parametrize("band_bytes", ["256b", "1m"])
def test_running_totals_with_single_and_multiple_range_buckets(
    skewed, setting, band_bytes
):
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", band_bytes)
    result = running_totals(skewed, ["key"], {"w": col("weight")}, ["grp"])
    expected = []
    for rows in GROUPS.values():
        prefix_sums = list(accumulate((row[2] for row in rows), initial=0))
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(rows, prefix_sums)
        ]
    assert_same_rows(result, expected)
    assert "SinglePartition" not in get_executed_plan(result)


def test_finds_predecessors_across_range_buckets(skewed):
    result = with_predecessors(skewed, ["grp"], ["key"]).selectExpr(
        "key", "previous.key AS p", "first.key AS f"
    )
    key_lists = ([row[0] for row in rows] for rows in GROUPS.values())
    assert_same_rows(
        result,
        [
            (key, prev, keys[0])
            for keys in key_lists
            for prev, key in zip([None, *keys], keys)
        ],
    )


@pytest.mark.parametrize("k", [3, 2000])
def test_top_k_per_group(skewed, k):
    result = top_k(skewed, ["grp"], [desc("weight"), "key"], k)
    ranked = (sorted(rows, key=lambda row: -row[2])[:k] for rows in GROUPS.values())
    assert_same_rows(
        result, [(*row, rank) for rows in ranked for rank, row in enumerate(rows, 1)]
    )
    assert ("WindowGroupLimit" in get_executed_plan(result)) == (k == 3)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_handles_skewed_and_null_keys(spark, skewed, either_size, how):
    lookup_df = local_table(
        spark,
        [("hot", 1), ("a", None), ("unused", 3), (None, 4)],
        "grp string, code int",
    )
    result = join_lookup(skewed, lookup_df, ["grp"], how)
    expected = skewed.join(lookup_df, "grp", how)
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


def test_list_lookup_preserves_order_and_duplicates(spark, either_size):
    rows = [(1, ["b", "a", "?", None, "b"]), (2, []), (3, None), (4, ["a"]), (4, ["a"])]
    lookup = ListLookup(
        local_table(spark, [("a", 10), ("b", 20)], "value string, code int")
    )
    result = lookup.apply(
        local_table(spark, rows, "key int, words array<string>"),
        col("words"),
        "words",
        -1,
    )
    assert_same_rows(
        result, [(1, [20, 10, -1, -1, 20]), (2, []), (3, []), (4, [10]), (4, [10])]
    )


def test_exact_quantiles_match_numpy_and_ignore_non_finite_values(skewed):
    df = skewed.selectExpr(
        "weight",
        "key / 7 AS `a.b`",
        "if(key = 5, 2.5D, double('nan')) AS single",
        "double('-inf') AS nothing",
    )
    probabilities = [0, 0.05, 1 / 3, 0.5, 0.99, 1]
    quantiles = column_quantiles(df, df.columns, probabilities)
    assert quantiles["weight"] == pytest.approx(
        np.quantile([row[2] for row in ROWS], probabilities)
    )
    assert quantiles["a.b"] == pytest.approx(
        np.quantile([row[0] / 7 for row in ROWS], probabilities)
    )
    assert (quantiles["single"], quantiles["nothing"]) == ([2.5] * 6, None)


def test_measure_bytes_includes_nested_values(spark):
    nested_df = spark.range(10).selectExpr(
        "array(struct(map('k', repeat('x', 1000)), array(array(1, 2))))"
    )
    assert 10_000 < measure_bytes(nested_df) < 12_000


def test_materialize_writes_to_shared_folder(spark, skewed):
    folder = files.qualify_path(spark, get_shared_folder(spark))
    assert all(
        files.qualify_path(spark, path).startswith(folder)
        for path in materialize(skewed).inputFiles()
    )


def test_shared_folder_defaults_to_warehouse_subdirectory(spark, tmp_path):
    checkpoint_dirs = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    folder = get_shared_folder(
        SimpleNamespace(
            sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
        )
    )
    assert checkpoint_dirs == [folder] == [str(path) for path in tmp_path.iterdir()]
