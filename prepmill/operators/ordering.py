"""Row numbers, running totals and top-k that never send a whole table or a skewed group to a single task.

Rows are range-partitioned by the sort order, with the partition ID in `_band`. A *slice* is the part of a group within
one partition. Each slice is processed locally, and only one summary row per slice is exchanged. Range boundaries are
sampled, so the rows are materialized once, one file per partition, to keep them stable across later stages and retries.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    first,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from prepmill.functions.columns import literal, named, quote
from prepmill.operators.sizing import shuffle_partition_count
from prepmill.workspace import materialize

SortOrder = Sequence[Column | str]

_SLICE_KEYS = ["_group", "_band"]
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33
_MAX_TOP_K_CANDIDATES = 1_000_000


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame,
    order_by: SortOrder = (),
    name: str = "position",
    persist: Callable[[DataFrame], DataFrame] = materialize,
) -> NumberedRows:
    """Assign consecutive 0-based row numbers. Without `order_by`, the order is arbitrary and there is no shuffle.

    `persist` is the function that writes the intermediate rows, either `materialize` or `snapshot`.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    persisted = persist(df.withColumn(name, monotonically_increasing_id()))
    partition_id = f"int(shiftright({quote(name)}, {_ROW_BITS}))"
    row_counts = dict(persisted.groupBy(expr(partition_id)).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    position = expr(
        f"{literal(offsets)}[{partition_id}] + ({quote(name)} & {(1 << _ROW_BITS) - 1})"
    )
    return NumberedRows(persisted.withColumn(name, position), offsets[-1])


def group_key(by: Sequence[str]) -> Column:
    """Combine the `by` columns into one null-safe join key. Nulls compare equal inside a struct."""
    return struct(*map(named, by)) if by else lit(0)


def _range_partition(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    partitioned = df.repartitionByRange(*map(named, by), *order_by)
    return materialize(
        partitioned.withColumns(
            {"_group": group_key(by), "_band": spark_partition_id()}
        )
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Give each range its own partition. Hash partitioning would give some tasks several ranges and others none."""
    num_partitions = len(df.inputFiles())
    return df.repartitionById(num_partitions, "_band") if num_partitions > 1 else df


def _slice_window(by: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return Window.partitionBy(*map(named, by), "_band").orderBy(*order_by)


def _cross_partition_totals(df: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
    """For each slice of a multi-partition group, sum the weights of the preceding slices and of all other slices."""
    slice_totals = df.groupBy(_SLICE_KEYS).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    offsets = slice_totals.selectExpr(
        *_SLICE_KEYS,
        "count(*) OVER (PARTITION BY _group) AS _slices",
        *(
            f"sum({name}) OVER (PARTITION BY _group ORDER BY _band) - {name} AS _{name}_before"
            for name in weights
        ),
        *(
            f"sum({name}) OVER (PARTITION BY _group) - {name} AS _{name}_total"
            for name in weights
        ),
    )
    return offsets.where("_slices > 1")


def running_totals(
    df: DataFrame,
    order_by: SortOrder,
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each weight, add `<name>_before` (sum over the group's preceding rows) and `<name>_total` (group sum).

    `order_by` must be unique within each group.
    """
    partitioned = _range_partition(df, by, order_by)
    running_window = _slice_window(by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {}
    for name, weight in weights.items():
        local_sums |= {
            f"{name}_before": F.sum(weight).over(running_window) - weight,
            f"{name}_total": F.sum(weight).over(full_window),
        }
    summed = _repartition_by_range_id(partitioned).withColumns(local_sums)
    if len(partitioned.inputFiles()) <= 1:
        return summed.drop(*_SLICE_KEYS)

    # Safe to broadcast: only a partition's first and last groups can span partitions, so it adds at most two rows.
    offsets = broadcast(_cross_partition_totals(partitioned, weights))
    totals = {name: expr(f"{name} + nvl(_{name}, 0)") for name in local_sums}
    return (
        summed.join(offsets, _SLICE_KEYS, "left")
        .withColumns(totals)
        .drop(*offsets.columns)
    )


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`."""
    ranked = running_totals(df, order_by, {"_rows": lit(1)}, by)
    return ranked.withColumnsRenamed(
        {"_rows_before": "position", "_rows_total": "group_size"}
    )


def with_predecessors(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `previous` and `first` structs holding the `order_by` columns of the group's preceding and first rows."""
    partitioned = _range_partition(df, by, order_by)
    sort_key = struct(*order_by)
    slice_bounds = partitioned.groupBy(_SLICE_KEYS).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    group_window = Window.partitionBy("_group").orderBy("_band")
    boundaries = slice_bounds.select(
        *_SLICE_KEYS,
        lag("last").over(group_window).alias("previous"),
        first("first").over(group_window).alias("first"),
    )
    # Safe to broadcast: only a partition's first group can start in an earlier partition, so it adds at most one row.
    boundaries = broadcast(boundaries.where("previous IS NOT NULL"))
    slice_window = _slice_window(by, order_by)
    predecessors = {
        "previous": coalesce(lag(sort_key).over(slice_window), "previous"),
        "first": coalesce("first", first(sort_key).over(slice_window)),
    }
    return (
        _repartition_by_range_id(partitioned)
        .join(boundaries, _SLICE_KEYS, "left")
        .withColumns(predecessors)
        .drop(*_SLICE_KEYS)
    )


def top_k(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based rank. `order_by` must be unique within each group.

    Spark's window group limit keeps only `k` rows per group and task before the shuffle. If `k` is too large for that,
    or `k` rows from every task would still overload one reducer, groups are salted and pre-filtered per salt.
    """
    if not by:
        return (
            df.orderBy(*order_by)
            .limit(k)
            .withColumn(name, row_number().over(Window.orderBy(*order_by)))
        )

    def limit_per_group(candidates: DataFrame, *keys: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(name, rank).where(named(name) <= k)

    spark = df.sparkSession
    keys = [named(column) for column in by]
    uses_group_limit = k <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        not uses_group_limit
        or k * shuffle_partition_count(spark) > _MAX_TOP_K_CANDIDATES
    ):
        salt = pmod(
            xxhash64(*map(named, df.columns)), lit(max(_MAX_TOP_K_CANDIDATES // k, 16))
        )
        df = limit_per_group(df, *keys, salt)
    return limit_per_group(df, *keys)
