import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from prepmill.llm import queries
from prepmill.llm.norm_buckets import (
    NormBucketSearch,
    _prune_by_coordinates,
    _prune_by_norm,
    _Vectors,
    quantize,
)
from prepmill.plans.equivalents import equivalent_sql
from prepmill.sources.tables import local_table
from tests.support import assert_same_rows

SCHEMA = "id long, vector array<long>"
MAX_LONG = 2**63 - 1


def brute_force_top_k(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in query_vectors.items():
        inner_products = {
            n: sum(a * b for a, b in zip(query, v))
            for n, v in vectors.items()
            if n != query_id
        }
        scores = [
            (-max(-MAX_LONG, min(product, MAX_LONG)), n)
            for n, product in inner_products.items()
        ]
        neighbours += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def test_query_matches_equivalent_sql(spark, data):
    result = queries.top_inner_products(spark, data.path)
    expected = data.sql(equivalent_sql(queries.top_inner_products))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("coordinate_cosine", [0.0, 0.9, 2.0])
def test_all_pruning_strategies_match_brute_force(spark, coordinate_cosine):
    rng = np.random.default_rng(3)
    values = (rng.normal(size=(1500, 5)) * rng.lognormal(2, 0.7, (1500, 1))).astype(int)
    values[::3], values[7], values[14] = [40, -30, 0, 5, 9], 0, -values[8]
    vectors = dict(enumerate(values.tolist()))
    query_vectors = {n: vectors[n] for n in range(0, 1500, 7)}
    search = NormBucketSearch(
        6,
        block_rows=80,
        shard_rows=200,
        bucket_rows=40,
        coordinate_cosine=coordinate_cosine,
    )
    result = search.search(
        local_table(spark, query_vectors.items(), SCHEMA),
        local_table(spark, vectors.items(), SCHEMA),
    )
    assert_same_rows(result, brute_force_top_k(query_vectors, vectors, 6))


def test_pruning_reduces_candidate_pairs():
    def make_vectors(*values) -> _Vectors:
        return _Vectors(
            np.arange(len(values)), np.linalg.norm(values, axis=1), np.array(values)
        )

    query = make_vectors([10, 0])
    bucket = make_vectors([0, 10], [10, 0], [-10, 0], [8, 0])
    cosine = np.array([0.9])
    assert _prune_by_coordinates(query, bucket, cosine, 1)[1].tolist() == [1, 3]
    assert _prune_by_norm(query, bucket, cosine, np.array([-1000]))[1].tolist() == [
        0,
        1,
        2,
    ]


def test_handles_edge_case_vectors(spark):
    large_value = 2**30 + 1
    valid_vectors = {
        1: [large_value, 3],
        2: [large_value, 2],
        3: [-large_value],
        4: [],
        5: [0, 0, 7],
        6: [1, 1],
        9: [2**40, 0],
    }
    rows = [
        *valid_vectors.items(),
        (6, [1, 1]),
        (6, [2, 0]),
        (7, None),
        (8, [1, None]),
        (None, [1, 1]),
    ]
    vectors_df = local_table(spark, rows, SCHEMA)
    assert_same_rows(
        NormBucketSearch(20).search(vectors_df, vectors_df),
        brute_force_top_k(valid_vectors, valid_vectors, 20),
    )


@pytest.mark.parametrize("coordinate_cosine", [0.0, 2.0])
def test_search_includes_vectors_with_very_large_norms(spark, coordinate_cosine):
    values = np.random.default_rng(5).integers(-50, 50, (200, 3)).tolist()
    values += [
        [2**55 + 1, -(2**55), 3],
        [2**55, 2**55, 1],
        [2**40, 0, 0],
        [MAX_LONG] * 3,
        [-MAX_LONG - 1, 0, 1],
    ]
    vectors = dict(enumerate(values))
    vectors_df = local_table(spark, vectors.items(), SCHEMA)
    search = NormBucketSearch(
        4,
        block_rows=30,
        shard_rows=64,
        bucket_rows=3,
        coordinate_cosine=coordinate_cosine,
    )
    assert sorted(
        map(tuple, search.search(vectors_df, vectors_df).collect())
    ) == brute_force_top_k(vectors, vectors, 4)


def test_empty_table(spark):
    empty_df = local_table(spark, [], SCHEMA)
    assert NormBucketSearch(3).search(empty_df, empty_df).collect() == []


def test_quantize(spark):
    floats_df = local_table(
        spark,
        [([0.999, -0.001, None, math.nan, -math.inf, 1e30],)],
        "vector array<float>",
    )
    assert floats_df.select(quantize(col("vector"), 64)).first()[0] == [
        63,
        -1,
        None,
        None,
        None,
        MAX_LONG,
    ]
