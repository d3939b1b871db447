"""Deterministic dataset splitting and shuffling."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from prepmill.functions.buckets import md5_mod_100
from prepmill.functions.draws import random_bits
from prepmill.operators.ordering import SortOrder, number_rows

_HISTOGRAM_BITS = 12
_HASH_BITS = 50


def split_by_modulo(key: str, modulus: int = 5) -> Column:
    """Assign 'test' where the integer `key` is a multiple of `modulus`, and 'train' otherwise."""
    return when(col(key) % modulus == 0, "test").otherwise("train")


def split_by_hash(key: str, eval_percent: int, seed: int = 0) -> Column:
    """Assign 'eval' to about `eval_percent` of the integer keys, by the MD5 of key + seed, and 'train' to the rest."""
    return when(
        md5_mod_100(col(key).cast("decimal(20)") + seed) < eval_percent, "eval"
    ).otherwise("train")


def bottom_k_predicate(
    df: DataFrame, row_hash: Column, compute_k: Callable[[int], int]
) -> Column:
    """Return a predicate matching exactly the `compute_k(row_count)` rows of `df` with the lowest 64-bit `row_hash`.

    Finds the cut-off using histograms of increasingly long bit prefixes. Each is a small aggregation, so no rows are
    sorted.
    """
    shift = 64
    in_bucket = lit(True)
    remaining = None
    while True:
        shift = max(shift - _HISTOGRAM_BITS, 0)
        prefix = shiftright(row_hash, shift)
        histogram = sorted(df.where(in_bucket).groupBy(prefix).count().collect())
        if remaining is None:
            row_count = sum(bucket_size for _, bucket_size in histogram)
            remaining = min(compute_k(row_count), row_count)
            if remaining <= 0:
                return lit(False)
        for bucket, bucket_size in histogram:
            if bucket_size >= remaining:
                break
            remaining -= bucket_size
        if bucket_size == remaining or shift == 0:
            return prefix <= bucket
        in_bucket = prefix == bucket


def split_exactly(
    df: DataFrame,
    key: Sequence[str],
    train_fraction: float = 0.8,
    seed: int = 0,
    round_down: bool = False,
) -> Column:
    """Assign 'train' to a uniform random sample of exactly `train_fraction` of the rows, and 'eval' to the rest."""
    ratio = Fraction(train_fraction).limit_denominator(1_000_000)
    rounding = 0 if round_down else Fraction(1, 2)
    is_train = bottom_k_predicate(
        df,
        random_bits(seed, "split", *key),
        lambda count: int(count * ratio + rounding),
    )
    return when(is_train, "train").otherwise("eval")


def split_by_ranges(
    df: DataFrame, order_by: SortOrder, ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Return the rows in each (start, count) position range, with the range name as `split`. Ranges may overlap."""
    numbered_df = number_rows(df, order_by, "_position").rows
    names = (
        when(col("_position").between(start, start + n - 1), name)
        for name, (start, n) in ranges.items()
    )
    return numbered_df.withColumn("split", explode(array_compact(array(*names)))).drop(
        "_position"
    )


def shuffle_epochs(
    df: DataFrame,
    key: Sequence[str],
    epochs: int,
    batch_size: int,
    shards: int,
    drop_remainder: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Repeat and reshuffle the rows for each `epoch`, assigning a `position`, `batch_no` and `shard`."""
    repeated_df = df.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    # Pack the epoch into the high bits of one sort key so Spark can order nearly all rows without full row comparisons.
    row_hash = shiftrightunsigned(
        random_bits(seed, "epochs", "epoch", *key), 64 - _HASH_BITS
    )
    keyed_df = repeated_df.withColumn(
        "_order", shiftleft(col("epoch").cast("bigint"), _HASH_BITS) + row_hash
    )
    numbered_df, row_count = number_rows(keyed_df, ["_order", *key])
    epoch_size = row_count // epochs
    shuffled_df = numbered_df.drop("_order").withColumn(
        "position", col("position") % max(epoch_size, 1)
    )
    if drop_remainder:
        shuffled_df = shuffled_df.where(
            col("position") < epoch_size - epoch_size % batch_size
        )
    return shuffled_df.selectExpr(
        "*",
        f"position div {batch_size} AS batch_no",
        f"int(position % {shards}) AS shard",
    )
