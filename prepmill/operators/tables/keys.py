"""Join key discovery and ordered concatenation of tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, count, desc, expr, lit

from prepmill.functions.columns import literal, named, quote
from prepmill.operators.ordering import SortOrder, number_rows, top_k
from prepmill.operators.sizing import repartition_if_small
from prepmill.sources.tables import local_table

_SCHEMA = "left_column string, right_column string, n_right bigint, n_shared bigint, similarity double"
_MASK_BITS = 63


def _compute_containment(
    left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each pair, compute the percentage of the right column's distinct non-null values found in the left column.

    All pairs share one shuffle: each value gets a bitmask of the columns it occurs in, and each pair is then
    evaluated using only the counts per bitmask.
    """
    if not pairs:
        return local_table(left.sparkSession, [], _SCHEMA)
    columns = list(
        dict.fromkeys((side, pair[side]) for side in (0, 1) for pair in pairs)
    )
    types = list(dict.fromkeys(left.schema[name].dataType for name, _ in pairs))
    mask_words = range(-(-len(columns) // _MASK_BITS))

    def value_struct_sql(df: DataFrame, name: str, bit: int) -> str:
        column_type = df.schema[name].dataType
        values = (
            f"CAST({quote(name) if dtype == column_type else 'NULL'} AS {dtype.simpleString()}) AS value{i}"
            for i, dtype in enumerate(types)
        )
        masks = (
            f"{(word == bit // _MASK_BITS) << (bit % _MASK_BITS)}L AS mask{word}"
            for word in mask_words
        )
        return f"struct({', '.join([*values, *masks])}, {quote(name)} IS NOT NULL AS present)"

    def unpivot(df: DataFrame, side: int) -> DataFrame:
        structs = (
            value_struct_sql(df, name, bit)
            for bit, (column_side, name) in enumerate(columns)
            if column_side == side
        )
        return (
            repartition_if_small(df)
            .selectExpr(f"inline(array({', '.join(structs)}))")
            .where("present")
        )

    def in_column_sql(side: int, name: str) -> str:
        return "bit_get(mask{}, {}) = 1".format(
            *divmod(columns.index((side, name)), _MASK_BITS)
        )

    value_masks = (
        unpivot(left, 0)
        .union(unpivot(right, 1))
        .groupBy(*(f"value{i}" for i in range(len(types))))
    )
    value_masks = value_masks.agg(
        *(bit_or(f"mask{word}").alias(f"mask{word}") for word in mask_words)
    )
    mask_counts = value_masks.groupBy(*(f"mask{word}" for word in mask_words)).agg(
        count("*").alias("n")
    )
    pair_structs = (
        f"({literal(a)} AS left_column, {literal(b)} AS right_column, {in_column_sql(0, a)} AS in_left, {in_column_sql(1, b)} AS kept)"
        for a, b in pairs
    )
    per_pair = mask_counts.selectExpr(
        "n", f"inline(array({', '.join(pair_structs)}))"
    ).where("kept")
    counts = per_pair.groupBy("left_column", "right_column").agg(
        expr("sum(n) AS n_right"), expr("sum(if(in_left, n, 0)) AS n_shared")
    )
    return counts.selectExpr("*", "100 * n_shared / n_right AS similarity")


def column_containment(
    left: DataFrame, right: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    """Return one row with the containment of `right_column` in `left_column`.

    The result is empty if `right_column` has no non-null values.
    """
    common_type = (
        left.select(named(left_column))
        .union(right.select(named(right_column)))
        .schema[0]
        .dataType
    )
    left = left.select(named(left_column).cast(common_type))
    right = right.select(named(right_column).cast(common_type))
    return _compute_containment(left, right, [(left_column, right_column)])


def suggest_join_keys(left: DataFrame, right: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` same-type column pairs by containment, computed over all rows."""
    pairs = [
        (a.name, b.name)
        for a in left.schema
        for b in right.schema
        if a.dataType == b.dataType
    ]
    scored = _compute_containment(left, right, pairs)
    top_pairs = top_k(
        scored, [], [desc("similarity"), "left_column", "right_column"], k
    )
    return top_pairs.select("rank", *scored.columns)


def concatenate(tables: Sequence[DataFrame], order_by: SortOrder) -> DataFrame:
    """Union the tables in order, keeping duplicates. Add the table index `source_no` and the global `position`."""
    tagged = (table.withColumn("source_no", lit(i)) for i, table in enumerate(tables))
    return number_rows(
        reduce(lambda a, b: a.unionByName(b), tagged), ["source_no", *order_by]
    ).rows
