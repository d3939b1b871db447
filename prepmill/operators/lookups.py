"""Joins against lookup tables with unique keys: broadcast joins for small tables, skew-safe joins for large ones."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from prepmill.functions.columns import all_not_null, named
from prepmill.kernels.lists import (
    split_batches_by_rows,
    list_lengths,
    numbers,
    to_lists,
)
from prepmill.operators.sizing import fits_broadcast, shuffle_partition_count
from prepmill.sources import files
from prepmill.workspace import materialize, scratch_path

EncodedBatchTransform = Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch]

# Approximate size of a broadcast join's hash table as a multiple of the size of its rows.
_JOIN_MEMORY_FACTOR = 4


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to `table` if its measured size allows. Use only when the join key cannot be skewed."""
    return broadcast(table) if fits_broadcast(table, _JOIN_MEMORY_FACTOR) else table


def find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the N most frequent non-null keys for N shuffle partitions. No other key can exceed 1/N of the rows."""
    key_counts = (
        facts.where(all_not_null(on))
        .groupBy(*map(named, on))
        .agg(count("*").alias("_rows"))
    )
    top_keys = key_counts.orderBy(desc("_rows"), *map(named, on)).limit(
        shuffle_partition_count(facts.sparkSession)
    )
    return top_keys.drop("_rows")


def join_lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to a lookup table with one row per join key. Pass `small` if its size has already been checked.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. For a large table, a scan of the join keys finds the hot keys.
    Fact rows with a hot key are matched against a broadcast of just those lookup rows and then salted, so the shuffle
    join sees only evenly distributed keys. `facts` is never materialized. If it is expensive to compute, pass a
    cheaper `key_source` with the same keys for the scan.
    """
    on = list(on)
    if fits_broadcast(table, _JOIN_MEMORY_FACTOR) if small is None else small:
        return facts.join(broadcast(table), on, how)
    key_cols = [named(name) for name in on]
    value_names = [name for name in table.columns if name not in on]
    entries = table.select(
        *key_cols,
        struct(lit(True).alias("_found"), *map(named, value_names)).alias("_entry"),
    )
    hot_keys = broadcast(
        materialize(find_hot_keys(facts if key_source is None else key_source, on))
    )
    hot_entries = materialize(
        hot_keys.join(entries.join(hot_keys, on, "left_semi"), on, "left")
    )
    hot_entries = broadcast_if_small(
        hot_entries.select(*key_cols, struct("_entry").alias("_hot"))
    )

    def make_salted_key(salt: Column) -> Column:
        return struct(*key_cols, salt.alias("_salt")).alias("_salted")

    needs_lookup = col("_hot").isNull() & all_not_null(on)
    tagged = facts.join(hot_entries, on, "left")
    tagged = tagged.select(
        "*", make_salted_key(when(needs_lookup, 0).otherwise(spark_partition_id() + 1))
    )
    joined = tagged.join(
        entries.select(make_salted_key(lit(0)), "_entry"), "_salted", "left"
    )
    entry = coalesce("_hot._entry", "_entry")
    if how != "left":
        joined = joined.where(
            entry.isNull() if how == "left_anti" else entry.isNotNull()
        )
    value_cols = (
        [entry[name].alias(name) for name in value_names]
        if how in ("left", "inner")
        else []
    )
    return joined.select(
        *key_cols,
        *(named(name) for name in facts.columns if name not in on),
        *value_cols,
    )


def replicate(df: DataFrame, n_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row `n_copies` times (must be at least 1), with a zero-based copy index in `index_col`.

    Rows are exploded in two stages with a shuffle in between, so each explode expands a row by at most about
    sqrt(`n_copies`).
    """
    with_step = df.withColumn("_copies", n_copies).withColumn(
        "_step", ceil(sqrt("_copies"))
    )
    chunk_starts = with_step.withColumn(
        index_col, expr("explode(sequence(0L, _copies - 1, _step))")
    )
    copy_indices = sequence(
        named(index_col), least(named(index_col) + col("_step"), col("_copies")) - 1
    )
    repartitioned = chunk_starts.repartition(shuffle_partition_count(df.sparkSession))
    return repartitioned.withColumn(index_col, explode(copy_indices)).drop(
        "_copies", "_step"
    )


def _lookup_codes(lists: pa.Array, index: pd.Index, codes: pa.Array) -> pa.Array:
    elements = lists.flatten().dictionary_encode()
    row_indices = index.get_indexer(numbers(elements.dictionary))
    return codes.take(pa.array(row_indices, mask=row_indices < 0)).take(
        elements.indices
    )


def _build_lookup_index(table: pa.Table) -> tuple[pd.Index, pa.Array]:
    values, codes = (column.combine_chunks() for column in table.columns)
    return pd.Index(numbers(values)), codes


@dataclass
class _LazyCodeTable:
    """A value-to-code table in shared storage, loaded lazily when a task first accesses `value`."""

    table: str

    @cached_property
    def value(self) -> tuple[pd.Index, pa.Array]:
        filesystem, path = files.get_arrow_file_system(self.table)
        return _build_lookup_index(
            pq.read_table(
                path, filesystem=filesystem, partitioning=None, use_threads=False
            )
        )


class ListLookup:
    """Maps array elements to codes using a lookup table of distinct, non-null values and their codes.

    A small table is broadcast to avoid a shuffle. For a large table, the arrays are exploded, joined and collected
    back in order. Pass `small` if the size has already been checked.
    """

    def __init__(self, table: DataFrame, small: bool | None = None):
        self.table = table.toDF("_value", "_code")
        self._shared = None
        if fits_broadcast(self.table) if small is None else small:
            self._shared = self._share()

    def _share(self) -> Broadcast | _LazyCodeTable:
        return self.table.sparkSession.sparkContext.broadcast(
            _build_lookup_index(self.table.toArrow())
        )

    def apply(
        self, df: DataFrame, values: Column, output_col: str, default: object = None
    ) -> DataFrame:
        """Add the codes of `values` as `output_col`, using `default` for unknown values. Null arrays become empty."""
        if self._shared is None:
            return self._join(df, values, output_col, default)
        code_table = self._shared

        @arrow_udf(ArrayType(self.table.schema["_code"].dataType))
        def look_up(lists: pa.Array) -> pa.Array:
            codes = _lookup_codes(lists, *code_table.value)
            return to_lists(
                codes if default is None else codes.fill_null(default),
                list_lengths(lists),
            )

        return df.withColumn(output_col, look_up(values))

    def map_batches(
        self,
        df: DataFrame,
        column: str,
        transform: EncodedBatchTransform,
        schema: str,
        batch_size: int = 10_000,
    ) -> DataFrame:
        """Apply `transform` to each batch of up to `batch_size` rows and the flattened codes of its array `column`."""
        code_table = self._shared

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_rows(batches, batch_size):
                yield transform(
                    batch,
                    (
                        _lookup_codes(batch[column], *code_table.value)
                        if code_table
                        else batch["_found"].flatten()
                    ),
                )

        return (
            df if code_table else self._join(df, named(column), "_found", None)
        ).mapInArrow(transform_batches, schema)

    def _join(
        self, df: DataFrame, values: Column, output_col: str, default: object
    ) -> DataFrame:
        rows = materialize(
            df.withColumns({"_row": monotonically_increasing_id(), "_values": values})
        )
        exploded = rows.select("_row", posexplode("_values").alias("_at", "_value"))
        encoded = join_lookup(exploded, self.table, ["_value"], small=False)
        code = coalesce("_code", lit(default)).alias("code")
        lists = encoded.groupBy("_row").agg(
            sort_array(collect_list(struct("_at", code)))["code"].alias("_codes")
        )
        joined = rows.join(lists, "_row", "left").withColumn(
            output_col, coalesce("_codes", array())
        )
        return joined.drop("_row", "_values", "_codes")


class StoredListLookup(ListLookup):
    """A `ListLookup` whose tasks read a small table from shared storage, to avoid collecting it on the driver."""

    def _share(self) -> Broadcast | _LazyCodeTable:
        spark = self.table.sparkSession
        path = files.qualify_path(spark, scratch_path(spark, "lookup"))
        if not files.has_arrow_file_system(path):
            return super()._share()
        self.table.write.parquet(path)
        return _LazyCodeTable(path)
