"""Unit tests for column functions using handcrafted inputs."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, expr, lit, struct

from prepmill.functions import arrays
from prepmill.functions.boxes import MAX_LOG_SCALE, Box
from prepmill.functions.buckets import bucketize, md5_mod_100
from prepmill.functions.columns import literal
from prepmill.functions.draws import poisson, uniform
from prepmill.functions.patterns import compile_pattern, extract_named_groups
from prepmill.functions.relative_time import relative_time
from prepmill.functions.text import tokenize_reversibly, normalize
from prepmill.sources.tables import local_table


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def _make_box(*corners: float) -> Box:
    return Box(*(lit(float(corner)) for corner in corners))


@pytest.mark.parametrize(
    "original",
    [
        "it's \\ ${env:HOME} `x`\n\x01",
        -0.1,
        float("inf"),
        [["a"], ["b", "c"]],
        2**63 - 1,
    ],
)
def test_sql_literals_round_trip(value, original):
    assert value(expr(literal(original))) == original


@pytest.mark.parametrize("edges", [[], [3], [1.5, 3, 7], list(range(0, 400, 2))])
def test_buckets_are_left_closed(spark, edges):
    df = local_table(
        spark, [(None,), *((x,) for x in range(-1, 9))], "`x.y` int"
    ).withColumn("b", bucketize("x.y", edges))
    assert all(
        bucket == (None if x is None else sum(edge <= x for edge in edges))
        for x, bucket in df.collect()
    )


def test_md5_mod_100_uses_all_128_bits(spark):
    for number, bucket in (
        spark.range(-3, 200).select("id", md5_mod_100(col("id"))).collect()
    ):
        assert bucket == int(hashlib.md5(str(number).encode()).hexdigest(), 16) % 100


@pytest.mark.parametrize("mean", [0.1, 7.0, 5000.0])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    samples_df = (
        spark.range(20_000)
        .withColumn("u", uniform(0, "test", "id"))
        .select(poisson("u", mean).alias("k"))
    )
    sample_mean, sample_variance = samples_df.selectExpr(
        "avg(k)", "variance(k)"
    ).first()
    assert sample_mean == pytest.approx(mean, abs=5 * (mean / 20_000) ** 0.5)
    assert sample_variance == pytest.approx(mean, rel=0.1)


def test_multiset_intersection_size_matches_counter(spark):
    rng = random.Random(0)
    pairs = [
        tuple(rng.choices("abcd", k=rng.randrange(9)) for _ in "ab") for _ in range(200)
    ]
    df = local_table(spark, pairs, "a array<string>, b array<string>")
    for a, b, intersection_size in df.select(
        "*", arrays.multiset_intersection_size(col("a"), col("b"))
    ).collect():
        assert intersection_size == (Counter(a) & Counter(b)).total()


def test_array_functions(value):
    assert value(arrays.softmax(lit([1e308, 1e308, -1e300]))) == [0.5, 0.5, 0.0]
    assert value(arrays.top_k_indices(lit([1.0, 3.0, 0.0, 3.0]), 3)) == [1, 3, 0]
    assert value(
        arrays.pad_array(arrays.take_last(lit([1, 2, 3]), 2), 4, 9, left=True)
    ) == [9, 9, 2, 3]
    assert value(arrays.multi_hot(lit(["b", "A"]), ["a", "b", "c"], {"A": "a"})) == [
        1,
        1,
        0,
    ]


def test_text_functions(value):
    assert value(tokenize_reversibly(lit(" test? testing 123. "))) == [
        "test",
        "? ",
        "testing",
        "123",
        ".",
    ]
    assert (
        value(
            normalize(lit(" É  ``x''"), lower=True, keep_accents=True, keep_space=True)
        )
        == ' é  "x"'
    )


def test_relative_time_clamps_day_after_each_month_offset(value):
    now = expr("TIMESTAMP_NTZ '2024-03-31 23:59:59.9'")
    assert (
        value(relative_time(now, "now - 1M - 1M", "yyyy/MM/dd T HH.mm.ss"))
        == "2024/01/29 T 23.59.59"
    )
    with pytest.raises(ValueError, match="relative time"):
        relative_time(now, "now-1y")


def test_grok_patterns_combine_with_regex_groups(value):
    pattern = r"(a|[(])\((?<n>%{INT})\) %{PAIR:pair}"
    groups = value(
        struct(
            *extract_named_groups(
                lit("x a(-5) k=v"), pattern, {"PAIR": "%{WORD:key}=%{WORD}"}
            )
        )
    )
    assert groups.asDict() == {"n": "-5", "pair": "k=v", "key": "k"}
    with pytest.raises(ValueError, match="unknown pattern piece"):
        compile_pattern("%{NOTHING:x}")


@pytest.mark.parametrize("inclusive", [False, True])
def test_box_offsets_round_trip(value, inclusive):
    anchor = _make_box(0, 0, 9, 19)
    weights = (10, 10, 5, 5)
    offsets = _make_box(2, 3, 30, 11).offsets_from(anchor, inclusive, weights)
    assert value(offsets[0]) == pytest.approx(10 * 11.5 / (9 + inclusive))
    assert value(array(*anchor.moved_by(offsets, inclusive, weights))) == pytest.approx(
        [2, 3, 30, 11]
    )


def test_box_geometry(value):
    box = _make_box(1, 2, 3, 6)
    assert value(array(*box.relative_to((1, 0, 5, 8)))) == [0, 0.25, 0.5, 0.75]
    assert value(array(*box.grown(2).clipped((0, 1, 9, 7)))) == [0, 1, 4, 7]
    assert value(array(box.within((0, 0, 3, 6)), box.within((2, 0, 3, 6)))) == [
        True,
        False,
    ]
    assert value(
        box.moved_by([lit(99.0)] * 4, max_log_growth=MAX_LOG_SCALE).height
    ) == pytest.approx(125)
