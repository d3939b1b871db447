"""Exact quantiles for groups of any size, and sketch-based approximate quantiles.

Spark's `percentile` holds all distinct values of a group in one buffer. Here the values stay distributed, and only
those adjacent to a target rank are aggregated.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx, sort_array, when

from prepmill.functions.columns import is_finite, literal, named, quote
from prepmill.operators.ordering import running_totals

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 2000


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (`n`) of each `value` in each column (`column_no`) in a single scan."""
    values_sql = ", ".join(f"double({quote(name)})" for name in columns)
    unpivoted = df.selectExpr(
        *map(quote, by), f"posexplode(array({values_sql})) AS (column_no, value)"
    )
    return unpivoted.groupBy(*map(named, by), "column_no", "value").agg(
        count("*").alias("n")
    )


def weighted_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[float],
    *aggregates: Column,
) -> DataFrame:
    """Compute each group's `quantiles` of `value` weighted by `n`, interpolated at sorted position p * (rows - 1).

    Additional `aggregates` over the counts are computed in the same pass. Positions use exact rational arithmetic, so
    a quantile that falls on a value equals that value exactly.
    """
    fractions = [Fraction(p).limit_denominator(10_000) for p in probabilities]
    denominator = math.lcm(*(p.denominator for p in fractions))
    numerators = literal([int(p * denominator) for p in fractions])
    ranked = running_totals(counts, ["value"], {"n": col("n")}, by)
    rank_span = "greatest(n_total - 1, 1)"
    candidates = expr(f"""
        collect_list(CASE
            WHEN n_before = 0 OR ((n_before + n) * {denominator}) div {rank_span} > ((n_before - 1) * {denominator}) div {rank_span}
            THEN named_struct('until', n_before + n, 'value', value) END)""")
    groups = ranked.groupBy(*map(named, by)).agg(
        sort_array(candidates).alias("_near"),
        expr("max(n_total) - 1 AS _last"),
        *aggregates,
    )
    low = (
        f"get(filter(_near, v -> v.until > (step * _last) div {denominator}), 0).value"
    )
    high = f"get(filter(_near, v -> v.until > (step * _last + {denominator - 1}) div {denominator}), 0).value"
    quantiles = f"transform({numerators}, step -> {low} + ({high} - {low}) * (step * _last % {denominator}) / {denominator})"
    return groups.withColumn("quantiles", expr(quantiles)).drop("_near", "_last")


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    approximate: bool = False,
) -> dict[str, list[float] | None]:
    """Return the quantiles of each column's finite values, or None for a column with no finite values.

    Approximate quantiles are actual column values within 1 / `SKETCH_ACCURACY` of the target rank. They need a
    single scan and no shuffle.
    """
    if approximate:
        quantiles = dict(
            enumerate(
                df.agg(
                    *(approx_quantiles(named(c), probabilities) for c in columns)
                ).collect()[0]
            )
        )
    else:
        counts = count_numeric_values(df, columns).where(is_finite(col("value")))
        quantiles = dict(
            weighted_quantiles(counts, ["column_no"], probabilities).collect()
        )
    return {name: quantiles.get(i) for i, name in enumerate(columns)}


def approx_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression for the approximate quantiles of the finite values."""
    finite = when(is_finite(value), value.cast("double"))
    return percentile_approx(
        finite, expr(literal([float(p) for p in probabilities])), SKETCH_ACCURACY
    )
