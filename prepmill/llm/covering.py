"""Link all 64-bit fingerprints within a Hamming radius using covering locality-sensitive hashing (Pagh, 2016).

Each bit position gets a non-zero label of radius + 1 bits. Each label v defines one mask, which selects the positions
whose label has an odd dot product with v. The labels of any `radius` positions span a proper subspace, so some v is
orthogonal to all of them and its mask excludes those positions. Two fingerprints within the radius therefore always
collide in at least one hash table.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from prepmill.kernels.lists import align_batches_to_groups, numbers, run_start_mask
from prepmill.operators.lookups import join_lookup
from prepmill.sources.tables import local_table
from prepmill.workspace import materialize

BITS = 64

_BUCKET_KEYS = ["mask", "masked"]


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build signed 64-bit masks that all include `fixed_bits`. Any `radius` other bits are excluded by some mask."""
    labels = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not fixed_bits >> bit & 1
    ]
    return [
        fixed_bits
        + sum(
            bit
            for i, bit in enumerate(free_bits)
            if (labels[i % len(labels)] & label).bit_count() % 2
        )
        for label in labels
    ]


def _roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _roots(parents, left)
        right = _roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _link_buckets(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Compare the sorted fingerprints in each bucket and link each to the minimum of its component in that bucket."""
    fingerprints = numbers(batch["fingerprint"])
    bits = fingerprints.view(np.uint64)
    bucket_ids = np.append(
        np.cumsum(run_start_mask(*(numbers(batch[name]) for name in _BUCKET_KEYS))), 0
    )
    indices = np.arange(len(fingerprints))
    parents, left, offset = indices.copy(), indices, 1
    while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        _union_components(parents, matches, matches + offset)
        offset += 1
    non_roots = indices[parents != indices]
    return pa.record_batch(
        {
            "node": fingerprints[non_roots],
            "parent": fingerprints[_roots(parents, non_roots)],
        }
    )


def _rehash_entries(
    entries_df: DataFrame, masks: Sequence[int], radius: int
) -> DataFrame:
    """Rehash fingerprints that collide under one of `masks`, using covering masks over the remaining bits."""
    mask_pairs = [
        (mask, refined_mask)
        for mask in masks
        for refined_mask in covering_masks(radius, mask)
    ]
    masks_df = broadcast(
        local_table(entries_df.sparkSession, mask_pairs, "mask long, finer long")
    )
    return entries_df.join(masks_df, "mask").selectExpr(
        "finer AS mask", "fingerprint & finer AS masked", "fingerprint"
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, bucket_rows: int = 4096
) -> DataFrame:
    """Return edges (`node`, `parent`) with the same connected components as the graph of all pairs within `radius`.

    `fingerprints_df` has one column of distinct, non-null longs. Each edge points to a smaller fingerprint, and a
    bucket emits at most one edge per member rather than all pairs. Buckets with more than `bucket_rows` members are
    repeatedly rehashed with masks covering their remaining bits, so tasks only compare small buckets and no match is
    missed.
    """
    if radius < 0 or bucket_rows < 1 << radius:
        raise ValueError("need radius >= 0 and bucket_rows >= 2 ** radius")
    mask_col = explode(lit(np.array(covering_masks(radius), np.int64))).alias("mask")
    entries_df = fingerprints_df.toDF("fingerprint").select(mask_col, "fingerprint")
    entries_df = entries_df.withColumn("masked", expr("fingerprint & mask"))
    small_bucket_dfs = []
    while True:
        hot_keys_df = materialize(
            entries_df.groupBy(_BUCKET_KEYS)
            .count()
            .where(col("count") > bucket_rows)
            .drop("count")
        )
        if hot_keys_df.isEmpty():
            break
        masks = [row.mask for row in hot_keys_df.select("mask").distinct().collect()]
        small_bucket_dfs.append(
            join_lookup(entries_df, hot_keys_df, _BUCKET_KEYS, "left_anti")
        )
        hot_entries_df = join_lookup(entries_df, hot_keys_df, _BUCKET_KEYS, "left_semi")
        entries_df = materialize(
            _rehash_entries(hot_entries_df, masks, radius).distinct()
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, _BUCKET_KEYS):
            yield _link_buckets(batch, radius)

    buckets_df = reduce(
        DataFrame.unionByName, small_bucket_dfs, entries_df
    ).repartition(*_BUCKET_KEYS)
    return buckets_df.sortWithinPartitions(*_BUCKET_KEYS, "fingerprint").mapInArrow(
        build_edges, "node long, parent long"
    )
