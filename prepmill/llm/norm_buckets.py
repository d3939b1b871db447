"""Exact top-k inner product search over vectors bucketed by norm (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of two norms and a cosine. Once a query has k scores, a bucket's maximum norm gives the
minimum cosine needed to enter the top k. Above 1 the bucket is skipped; near 1 a few coordinates prune most of its
vectors; otherwise they are pruned by norm alone. Remaining candidates are verified by their exact inner product.

Vectors are sorted by norm and split into shards, and queries are hash-partitioned into blocks. The highest-norm vectors
give each query an initial score threshold, so each block only searches shards that could improve its results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from prepmill.functions.arrays import dot
from prepmill.functions.buckets import bucketize
from prepmill.functions.columns import is_finite
from prepmill.kernels.lists import list_lengths, numbers, rank_in_run, run_start_mask
from prepmill.operators.lookups import replicate
from prepmill.operators.ordering import number_rows, top_k
from prepmill.workspace import materialize, materialize_with_metrics

_NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
# Below these bounds, an inner product and all its partial sums are exact in a double and a long, respectively.
_MAX_EXACT_DOUBLE = 2.0**52
_MAX_EXACT_LONG = 2.0**62
# Tolerance applied to bounds so that rounding errors never prune a true result.
_MARGIN = 1e-6
# A bucket ends when norms drop below this fraction of its largest norm, subject to a minimum row count.
_BUCKET_SPAN, _MIN_BUCKET_ROWS = 0.9, 32
_MAX_SHARD_MARKS = 256
_PAIRS_PER_BATCH = 1 << 14


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x), clamped to the long range. Null and non-finite values become null."""
    return transform(
        vector, lambda x: when(is_finite(x), floor(x.cast("double") * scale))
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    lengths: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Vectors":
        lists = table["vector"].combine_chunks()
        values = np.zeros((len(table), dim), np.int64)
        values[np.arange(dim) < list_lengths(lists)[:, None]] = numbers(lists.flatten())
        return cls(table["id"].to_numpy(), table["length"].to_numpy(), values)

    def take(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(*(array[indices] for array in self))

    def angles(self) -> np.ndarray:
        """Return the angle between each vector and each coordinate axis."""
        return np.arccos(
            (self.values / np.maximum(self.lengths, 1)[:, None]).clip(-1, 1)
        )


_Products = tuple[np.ndarray, np.ndarray, np.ndarray]


def _multiply_exact(
    multiply: Callable, left: np.ndarray, right: np.ndarray, bound: float
) -> np.ndarray:
    """Compute integer products using the fastest dtype that is exact for magnitudes up to `bound`."""
    if bound >= _MAX_EXACT_LONG:
        return (
            multiply(left.astype(object), right.astype(object))
            .clip(-_MAX_SCORE, _MAX_SCORE)
            .astype(np.int64)
        )
    dtype = np.float64 if bound < _MAX_EXACT_DOUBLE else np.int64
    return multiply(left.astype(dtype), right.astype(dtype)).astype(np.int64)


def _prune_by_norm(
    queries: _Vectors, bucket: _Vectors, cosines: np.ndarray, thresholds: np.ndarray
) -> _Products:
    """Prune candidates by norm and return (query row, bucket row, product) for those that meet the threshold."""
    candidates = bucket.values[bucket.lengths >= cosines.min() * bucket.lengths[0]]
    bounds = queries.lengths * bucket.lengths[0]
    products = np.empty((len(bounds), len(candidates)), np.int64)
    # Process high-norm queries separately so that one outlier does not force a slower dtype on the whole block.
    for mask in (bounds < _MAX_EXACT_DOUBLE, bounds >= _MAX_EXACT_DOUBLE):
        products[mask] = _multiply_exact(
            np.matmul, queries.values[mask], candidates.T, bounds[mask].max(initial=0)
        )
    rows, columns = np.nonzero(products >= thresholds[:, None])
    return rows, columns, products[rows, columns]


def _prune_by_coordinates(
    queries: _Vectors, bucket: _Vectors, cosines: np.ndarray, num_axes: int
) -> _Products:
    """Return (query row, bucket row, product) for vectors whose angles to a query's dominant axes are near its own."""
    query_angles = queries.angles()
    bucket_angles = bucket.angles().T
    max_angles = np.arccos(cosines)[:, None] + _MARGIN
    feasible = np.ones((len(query_angles), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(queries.values))[:, :num_axes].T:
        feasible &= (
            np.abs(
                bucket_angles[axes] - np.take_along_axis(query_angles, axes[:, None], 1)
            )
            <= max_angles
        )
    rows, columns = np.nonzero(feasible)
    products = np.empty(len(rows), np.int64)
    bounds = queries.lengths[rows] * bucket.lengths[columns]
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        left = queries.values[rows[batch]]
        right = bucket.values[columns[batch]]
        products[batch] = _multiply_exact(np.vecdot, left, right, bounds[batch].max())
    return rows, columns, products


class _TopKBuffer:
    """Tracks the running top k (score, id) pairs per query. Unfilled slots hold the query's initial threshold."""

    def __init__(self, queries: pa.Table, k: int):
        self._own_ids = queries["id"].to_numpy()
        self._bars = queries["bar"].fill_null(_NO_SCORE).to_numpy()[:, None]
        self._bar_ids = queries["bar_id"].fill_null(0).to_numpy()[:, None]
        self.scores, self.ids = self._bars.repeat(k, 1), self._bar_ids.repeat(k, 1)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        cutoff = self.scores[rows, -1]
        accept = (
            (scores > cutoff) | ((scores == cutoff) & (ids < self.ids[rows, -1]))
        ) & (ids != self._own_ids[rows])
        changed = np.unique(rows[accept])
        rows = np.concatenate([rows[accept], changed.repeat(k)])
        ids = np.concatenate([ids[accept], self.ids[changed].ravel()])
        scores = np.concatenate([scores[accept], self.scores[changed].ravel()])
        order = np.lexsort((ids, ~scores, rows))
        top_indices = order[rank_in_run(run_start_mask(rows[order])) < k]
        self.scores[changed], self.ids[changed] = scores[top_indices].reshape(
            -1, k
        ), ids[top_indices].reshape(-1, k)

    def found(self) -> pa.Table:
        is_new = (self.scores != self._bars) | (self.ids != self._bar_ids)
        query_ids = self._own_ids[np.nonzero(is_new)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "id": self.ids[is_new],
                "score": self.scores[is_new],
            }
        )


class _ShardScan(NamedTuple):
    """Searches one shard for a block of queries in a single task, scanning buckets in descending norm order."""

    k: int
    bucket_rows: int
    coordinate_cosine: float
    focus: int

    def search(self, table: pa.Table) -> pa.Table:
        is_query = table["position"].is_null()
        dim = int(list_lengths(table["vector"].combine_chunks()).max())
        shard = _Vectors.of(table.filter(pc.invert(is_query)).sort_by("position"), dim)
        return self._scan(table.filter(is_query), shard)

    def _buckets(self, shard: _Vectors) -> Iterator[_Vectors]:
        start, negated_norms = 0, -shard.lengths
        while start < len(negated_norms):
            num_similar = (
                np.searchsorted(
                    negated_norms, _BUCKET_SPAN * negated_norms[start], side="right"
                )
                - start
            )
            end = start + min(max(num_similar, _MIN_BUCKET_ROWS), self.bucket_rows)
            yield shard.take(slice(start, end))
            start = end

    def _scan(self, block: pa.Table, shard: _Vectors) -> pa.Table:
        queries = _Vectors.of(block, shard.values.shape[1])
        buffer = _TopKBuffer(block, self.k)
        for bucket in self._buckets(shard):
            thresholds = buffer.scores[:, -1].copy()
            cosines = (
                thresholds / np.maximum(queries.lengths * bucket.lengths[0], _MARGIN)
                - _MARGIN
            )
            if not (cosines <= 1).any():
                break
            use_coordinates = (cosines > 0) & (cosines >= self.coordinate_cosine)
            if len(idx := np.flatnonzero(use_coordinates & (cosines <= 1))):
                rows, columns, products = _prune_by_coordinates(
                    queries.take(idx), bucket, cosines[idx], self.focus
                )
                buffer.offer(idx[rows], bucket.ids[columns], products)
            if len(idx := np.flatnonzero(~use_coordinates & (cosines <= 1))):
                rows, columns, products = _prune_by_norm(
                    queries.take(idx), bucket, cosines[idx], thresholds[idx]
                )
                buffer.offer(idx[rows], bucket.ids[columns], products)
        return buffer.found()


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.toDF("id", "vector").select(
        col("id").cast("long"), col("vector").cast("array<long>")
    )
    norm = sqrt(dot(col("vector"), col("vector")))
    df = df.where(col("id").isNotNull() & norm.isNotNull())
    return (
        df.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", norm)
    )


@dataclass(frozen=True)
class NormBucketSearch:
    """Finds the top `k` inner products for each query. The other settings only affect speed and per-task memory.

    A task holds about `block_rows` queries and at most `shard_rows` vectors, in buckets of at most `bucket_rows`. When
    the required cosine is at least `coordinate_cosine`, a bucket is pruned on the query's `focus` largest coordinates.
    """

    k: int
    block_rows: int = 2048
    shard_rows: int = 16384
    bucket_rows: int = 256
    coordinate_cosine: float = 0.9
    focus: int = 4

    def search(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return up to `k` (`query_id`, `rank`, `id`, `score`) rows per query, ranked from 1, ties broken by lower id.

        Both inputs have two columns: an integer id and an integer array (see `quantize`). A query never matches the
        vector with the same id. Shorter arrays are zero-padded. Rows with a null id, vector or component are dropped.
        Rows are deduplicated by id, keeping the lexicographically smallest vector. Inner products are exact regardless
        of vector norm; those that overflow a long are clamped to +/-(2^63 - 1).
        """
        queries = materialize(_prepare_vectors(queries))
        num_blocks = max(1, -(-queries.count() // self.block_rows))
        queries = queries.withColumn("block", pmod(xxhash64("id"), lit(num_blocks)))
        ordered, count = number_rows(
            materialize(_prepare_vectors(vectors)), [desc("length"), "id"]
        )
        head_rows = max(self.bucket_rows, self.k + 1)
        head = ordered.where(col("position") < head_rows).withColumn("shard", lit(0))
        tail = ordered.withColumn("position", col("position") - head_rows).where(
            "position >= 0"
        )

        unbounded = queries.selectExpr(
            "*", "0 AS shard", "bigint(NULL) AS bar", "bigint(NULL) AS bar_id"
        )
        # The head is in a single partition; without `replicate`, one task would create the copies for every block.
        head_hits = materialize(
            self._meet(unbounded, replicate(head, lit(num_blocks), "block"))
        )
        bounded = self._with_reach(
            queries.join(self._bars(head_hits), "id", "left"), tail, count - head_rows
        )
        bounded, (max_shards,) = materialize_with_metrics(bounded, F.max("reach"))
        routed = (
            bounded.where("reach > 0")
            .withColumn("shard", expr("explode(sequence(0, reach - 1))"))
            .drop("reach")
        )
        shards = tail.withColumn("shard", expr(f"position DIV {self.shard_rows}"))
        block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
        tail_hits = self._meet(
            routed,
            shards.where(col("shard") < (max_shards or 0)).withColumn(
                "block", block_ids
            ),
        )
        ranked = top_k(
            head_hits.unionByName(tail_hits),
            ["query_id"],
            [desc("score"), "id"],
            self.k,
        )
        return ranked.select("query_id", "rank", "id", "score")

    def _bars(self, hits: DataFrame) -> DataFrame:
        """Return the k-th result's score (`bar`) and id (`bar_id`) as the threshold for each query with `k` results."""
        kth = F.max(struct((-col("score")).alias("minus_score"), "id")).alias("last")
        complete = (
            hits.groupBy("query_id")
            .agg(kth, F.count("*").alias("results"))
            .where(col("results") == self.k)
        )
        return complete.selectExpr(
            "query_id AS id", "-last.minus_score AS bar", "last.id AS bar_id"
        )

    def _with_reach(
        self, queries: DataFrame, vectors: DataFrame, num_vectors: int
    ) -> DataFrame:
        """Add `reach`, the number of shards to scan. Norms in later shards are too small to meet the threshold."""
        num_shards = max(0, -(-num_vectors // self.shard_rows))
        stride = max(1, -(-num_shards // _MAX_SHARD_MARKS))
        boundaries = (
            vectors.where(col("position") % (stride * self.shard_rows) == 0)
            .select("length")
            .collect()
        )
        min_norm = coalesce(try_divide("bar", "length") * (1 - _MARGIN), lit(0.0))
        num_strides = bucketize(
            "minus_needed", sorted(-boundary.length for boundary in boundaries)
        )
        shards_to_scan = least(num_strides * stride, lit(num_shards))
        return (
            queries.withColumn("minus_needed", -min_norm)
            .withColumn("reach", shards_to_scan)
            .drop("minus_needed")
        )

    def _meet(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Group queries and replicated vectors by (block, shard) and run the search within each group."""
        scan = _ShardScan(self.k, self.bucket_rows, self.coordinate_cosine, self.focus)
        grouped = queries.unionByName(vectors, allowMissingColumns=True).groupBy(
            "block", "shard"
        )
        return grouped.applyInArrow(
            lambda table: scan.search(table), "query_id long, id long, score long"
        )
