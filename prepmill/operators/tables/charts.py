"""Aggregations for bar charts, crosstabs, box plots and density plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
)
from pyspark.sql.types import IntegralType, NumericType

from prepmill.functions.columns import all_not_null, is_finite, literal, named, quote
from prepmill.operators.frequencies import column_name
from prepmill.operators.quantiles import (
    QUARTILES,
    count_numeric_values,
    weighted_quantiles,
    approx_quantiles,
)


def summarize_groups(
    df: DataFrame, x: str, measures: Sequence[str], digits: int = 2
) -> DataFrame:
    """Compute the sum, mean, minimum, maximum and exact median of each measure, grouped by `x`.

    Rows with a null in `x` or in any measure are excluded.
    """
    counts = count_numeric_values(df.where(all_not_null([x, *measures])), measures, [x])
    aggregates = (
        "sum(value * n) AS total",
        "sum(n) AS size",
        "min(value) AS minimum",
        "max(value) AS maximum",
    )
    summary = weighted_quantiles(
        counts, [x, "column_no"], [0.5], *map(F.expr, aggregates)
    )
    stats = dict(
        total="total",
        mean="total / size",
        minimum="minimum",
        maximum="maximum",
        median="quantiles[0]",
    )
    rounded = (
        F.expr(f"round({expr}, {digits}) AS {name}") for name, expr in stats.items()
    )
    return summary.select(named(x), column_name(measures).alias("measure"), *rounded)


def cross_tabulate(
    df: DataFrame, x: str, y: str, max_categories: int = 20
) -> DataFrame:
    """Return the count `n` of every combination of `x` and `y` values, including zero counts and excluding nulls."""
    non_null = df.where(all_not_null([x, y]))
    categories = [
        value
        for (value,) in non_null.select(named(y))
        .distinct()
        .limit(max_categories + 1)
        .collect()
    ]
    if len(categories) > max_categories:
        raise ValueError(f"{y} has more than {max_categories} categories")
    counts = non_null.groupBy(named(x), named(y)).agg(count("*").alias("_n"))
    counts_by_x = counts.groupBy(named(x)).agg(
        map_from_entries(collect_list(struct(named(y), "_n"))).alias("_counts")
    )
    y_values = explode(
        lit(categories).cast(f"array<{df.schema[y].dataType.simpleString()}>")
    ).alias(y)
    return counts_by_x.select("*", y_values).selectExpr(
        quote(x), quote(y), f"nvl(_counts[{quote(y)}], 0) AS n"
    )


def count_values(df: DataFrame, x: str) -> DataFrame:
    """Return the count `n` of each value. Nulls are treated as 0 in numeric columns and as 'None' otherwise."""
    is_numeric = isinstance(df.schema[x].dataType, NumericType)
    value = (
        coalesce(named(x), lit(0))
        if is_numeric
        else coalesce(named(x).cast("string"), lit("None"))
    )
    return df.groupBy(value.alias(x)).agg(count("*").alias("n"))


def _five_number_summary_sql(digits: int) -> list[str]:
    whisker_length = "1.5 * (quantiles[2] - quantiles[0])"
    stats = {
        "lower_whisker": f"quantiles[0] - {whisker_length}",
        "q1": "quantiles[0]",
        "median": "quantiles[1]",
        "q3": "quantiles[2]",
        "upper_whisker": f"quantiles[2] + {whisker_length}",
    }
    return [f"round({expr}, {digits}) AS {name}" for name, expr in stats.items()]


def box_plot_by_group(df: DataFrame, x: str, y: str, digits: int = 2) -> DataFrame:
    """Compute exact quartiles of `y` grouped by `x`. The whiskers are the 1.5 IQR fences, not clipped to the data."""
    counts = count_numeric_values(
        df.where(named(x).isNotNull() & is_finite(named(y))), [y], [x]
    )
    quartiles = weighted_quantiles(counts, [x], QUARTILES, F.sum("n").alias("n"))
    return quartiles.selectExpr(quote(x), "n", *_five_number_summary_sql(digits))


def box_plot_of_columns(
    df: DataFrame, columns: Sequence[str], digits: int = 2
) -> DataFrame:
    """Compute approximate quartiles and whiskers for each column in a single scan, without shuffling the rows."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count_if(is_finite(named(name))).alias("n"),
            approx_quantiles(named(name), QUARTILES).alias("quantiles"),
        )
        for name in columns
    )
    per_column = df.agg(array(*summaries).alias("boxes")).select(inline("boxes"))
    return per_column.selectExpr("column_name", "n", *_five_number_summary_sql(digits))


def density_grid(df: DataFrame, x: str, y: str, bins: int = 30) -> DataFrame:
    """Compute a `bins` by `bins` 2D histogram over the range of two numeric columns. Empty bins are omitted."""
    finite = df.where(is_finite(named(x)) & is_finite(named(y)))
    x_min, x_max, y_min, y_max = finite.agg(
        *(agg_fn(named(c)) for c in (x, y) for agg_fn in (F.min, F.max))
    ).collect()[0]

    def bin_index_sql(name: str, low: float | None, high: float | None) -> str:
        if low == high:
            return "0"
        if isinstance(df.schema[name].dataType, IntegralType):
            index = f"({bins} * (CAST({quote(name)} AS decimal(20)) - {low})) div {high - low}"
        else:
            index = f"floor({bins} * ({quote(name)} - {literal(low)}) / {literal(high - low)})"
        return f"int(least({index}, {bins - 1}))"

    binned = finite.selectExpr(
        f"{bin_index_sql(x, x_min, x_max)} AS x_bin",
        f"{bin_index_sql(y, y_min, y_max)} AS y_bin",
    )
    return binned.groupBy("x_bin", "y_bin").agg(count("*").alias("n"))
