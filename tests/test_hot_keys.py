"""Data skew tests: tasks stay balanced when one key has a third of the rows; partitioning does not affect results."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from prepmill.operators.lookups import join_lookup, replicate
from prepmill.operators.tables.selection import select_by_forest
from prepmill.operators.text.subword_learning import SubwordLearner, extract_pieces
from prepmill.sources.records import read_records, write_records
from prepmill.workspace import materialize
from tests.support import assert_same_rows


@pytest.fixture
def sixteen_tasks(setting):
    """Use 16 shuffle partitions and disable adaptive query execution and automatic broadcast joins."""
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_lookup_balances_hot_unmatched_and_null_keys_without_copying_facts(
    spark, sixteen_tasks
):
    key_expr = "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN NULL WHEN 3 THEN -1 ELSE id END AS key"
    facts = materialize(spark.range(0, 24_000, 1, 64).selectExpr(key_expr))
    joined = join_lookup(
        facts.repartition(64),
        spark.range(24_000).selectExpr("id AS key", "id"),
        ["key"],
        small=False,
    )
    assert largest_partition_fraction(joined) < 1 / 6
    assert joined.where("id = key").count() == 16_000
    assert set(facts.inputFiles()) <= set(joined.inputFiles())


def test_replicate_distributes_copies_across_partitions(spark, sixteen_tasks):
    replicated_df = replicate(
        spark.range(0, 2, 1, 1), expr("if(id = 0, 1, 1000)"), "copy"
    )
    assert_same_rows(replicated_df, [(0, 0), *((1, n) for n in range(1000))])
    assert largest_partition_fraction(replicated_df) < 1 / 8


def test_hot_prefix_is_split_across_partitions(spark):
    tokens_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, repeat('a', 40), '') || string(id) AS token", "1L AS n"
    )
    assert (
        sum(bound.startswith("aaa") for bound in SubwordLearner(tokens_df)._borders)
        >= 2
    )


def test_range_partitioned_piece_extraction_matches_single_pass():
    rng = random.Random(0)
    suffixes = sorted(
        ("".join(rng.choices("aab", k=rng.randint(1, 8))), rng.randint(1, 3))
        for _ in range(600)
    )
    bounds, first_pass = ["aaa", "aaabb", "ab", "b", "baab"], []
    for i, (low, high) in enumerate(zip(["", *bounds], [*bounds, "c"])):
        first_pass += extract_pieces(
            [row for row in suffixes if low <= row[0] < high],
            9,
            bounds[max(i - 1, 0) : i + 1],
        )
    second_pass = extract_pieces(sorted(row[:2] for row in first_pass if row[2]), 9)
    merged = [row[:2] for row in first_pass if not row[2]] + [
        row[:2] for row in second_pass
    ]
    assert sorted(merged) == sorted(row[:2] for row in extract_pieces(suffixes, 9))


def test_forest_selection_handles_unique_categorical_column(spark):
    df = spark.range(3000).selectExpr(
        "string(id) AS serial", "nullif(string(id % 3), '0') AS telling", "id % 3 AS y"
    )
    assert select_by_forest(df, ["serial", "telling"], "y", 1).transform(
        df
    ).columns == ["telling", "y"]


@pytest.mark.parametrize("classes", [2, 3])
def test_forest_selection_finds_predictive_high_cardinality_column(spark, classes):
    df = spark.range(9600).selectExpr(
        "id", "lpad(id % 480, 3, '0') AS shop", f"id % 480 DIV 16 % {classes} AS y"
    )
    df = df.selectExpr(
        "string(id) AS serial", "shop", "if(pmod(hash(id), 3) = 0, y, -1) AS hint", "y"
    )
    report_df = select_by_forest(df, ["serial", "hint", "shop"], "y", 1).report
    importances = dict(report_df.select("column_name", "importance").collect())
    assert importances["shop"] > 0.6 > 0.01 > importances["serial"]


def test_single_shard_is_encoded_in_parallel_and_preserves_order(spark, tmp_path):
    write_records(spark.range(5000), f"{tmp_path}/one", ["id"], 1, lit(0), [-col("id")])
    (shard,) = tmp_path.iterdir()
    gzip_header = shard.read_bytes()[:10]
    assert shard.read_bytes().count(gzip_header) >= 4
    assert [
        row.id for row in read_records(spark, str(shard), "id bigint").collect()
    ] == list(range(4999, -1, -1))
