"""Table-level and column-level data profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
)

from prepmill.functions.columns import (
    is_finite,
    literal,
    count_missing_cells,
    named,
    numeric_columns,
    string_columns,
)
from prepmill.functions.locations import parse_path, parse_url
from prepmill.operators.frequencies import (
    for_every_column,
    slot_of,
    summarize_frequencies,
    value_frequencies,
)
from prepmill.operators.ordering import top_k
from prepmill.operators.quantiles import count_numeric_values, weighted_quantiles
from prepmill.workspace import materialize

PROFILE_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
_CHARACTER_CLASSES = {
    "letters": "[A-Za-z]",
    "digits": "[0-9]",
    "spaces": r"\s",
    "other": r"[^A-Za-z0-9\s]",
}


def describe_table(df: DataFrame, name: str) -> DataFrame:
    """Return one row with the column names, row count, and the count and fraction of duplicate rows and null cells."""
    row_counts = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_copies"))
    totals = row_counts.agg(
        F.expr("nvl(sum(_copies), 0) AS n_rows"),
        F.expr("nvl(sum(_copies - 1), 0) AS n_duplicates"),
        coalesce(
            F.sum(count_missing_cells(df.schema.fields) * col("_copies")), lit(0)
        ).alias("n_cells_missing"),
    )
    return totals.selectExpr(
        f"{literal(name)} AS dataset",
        f"{literal(df.columns)} AS column_names",
        "*",
        "n_duplicates / greatest(n_rows, 1) AS p_duplicates",
        f"n_cells_missing / greatest(n_rows * {len(df.columns)}, 1) AS p_cells_missing",
    )


def _shape(counts_with_stats: DataFrame, bins: int) -> DataFrame:
    """Compute each column's central moment sums and its sum of squared counts over equal-width bins."""
    bin_index = f"least(floor(try_divide({bins} * (value - minimum), maximum - minimum)), {bins - 1})"
    binned = counts_with_stats.groupBy("column_no", F.expr(bin_index)).agg(
        F.expr("double(sum(n)) AS size"),
        *(F.expr(f"sum(n * pow(value - mean, {k})) AS m{k}") for k in (2, 3, 4)),
    )
    return binned.groupBy("column_no").agg(
        F.expr("sum(size * size) AS bin_squares"),
        *(F.expr(f"sum(m{k}) AS m{k}") for k in (2, 3, 4)),
    )


def profile_numbers(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10
) -> DataFrame:
    """Compute counts, range, moments, exact quantiles, dispersion and a uniformity statistic per numeric column."""
    return profile_numbers_across([(df, columns or numeric_columns(df))], bins)


def profile_numbers_across(
    tables: Sequence[tuple[DataFrame, Sequence[str]]], bins: int = 10
) -> DataFrame:
    """Compute the `profile_numbers` statistics for columns of several tables at once.

    Each table is scanned once to build value counts. Central moments are computed in a second pass over those
    counts, which keeps them numerically stable for values far from zero. Undefined statistics are null.
    """
    names, counts = [], None
    for df, columns in tables:
        table_counts = count_numeric_values(df, columns).withColumn(
            "column_no", col("column_no") + len(names)
        )
        counts = table_counts if counts is None else counts.unionByName(table_counts)
        names += columns
    counts = materialize(counts)
    finite = counts.where(is_finite(col("value")))
    non_finite_counts = counts.groupBy("column_no").agg(
        F.expr("sum(if(value IS NULL OR isnan(value), n, 0)) AS n_missing"),
        F.expr("sum(if(abs(value) = double('inf'), n, 0)) AS n_infinite"),
    )
    aggregates = (
        "sum(n) AS size",
        "count(*) AS n_distinct",
        "sum(if(value = 0, n, 0)) AS n_zeros",
        "min(value) AS minimum",
        "max(value) AS maximum",
        "sum(value * n) AS total",
        "if(count(*) = 1, min(value), sum(value * n) / sum(n)) AS mean",
    )
    base_stats = materialize(
        weighted_quantiles(
            finite, ["column_no"], PROFILE_QUANTILES, *map(F.expr, aggregates)
        )
    )
    counts_with_stats = finite.join(broadcast(base_stats), "column_no")
    deviations = counts_with_stats.groupBy(
        "column_no", F.expr("abs(value - quantiles[2]) AS value")
    ).agg(F.sum("n").alias("n"))
    mad = weighted_quantiles(deviations, ["column_no"], [0.5]).selectExpr(
        "column_no", "quantiles[0] AS mad"
    )
    stats = base_stats.join(_shape(counts_with_stats, bins), "column_no").join(
        mad, "column_no"
    )
    summary = for_every_column(
        non_finite_counts.join(stats, "column_no", "left"), names
    )
    summary = summary.selectExpr(
        "*", "double(size) AS k", "try_divide(m2, size - 1) AS variance"
    )
    return summary.selectExpr(
        "column_name",
        "nvl(size, 0) AS n",
        *(
            f"nvl({count}, 0) AS {count}"
            for count in ("n_missing", "n_infinite", "n_distinct", "n_zeros")
        ),
        "minimum",
        "maximum",
        "total",
        "mean",
        "variance",
        "sqrt(variance) AS std",
        "try_divide(sqrt(variance), mean) AS cv",
        "quantiles",
        "quantiles[3] - quantiles[1] AS iqr",
        "mad",
        "try_divide(k * m3, (k - 1) * (k - 2) * pow(variance, 1.5)) AS skewness",
        """try_divide(k * (k + 1) * m4, (k - 1) * (k - 2) * (k - 3) * variance * variance)
            - try_divide(3 * (k - 1) * (k - 1), (k - 2) * (k - 3)) AS kurtosis""",
        f"if(n_distinct > 1, {bins} * bin_squares / k - k, NULL) AS chi_square",
    )


def _top_values_exprs(field: str) -> tuple[str, str]:
    return (
        f"nvl(top.value.{field}, array()) AS top_values",
        "nvl(top.n, array()) AS top_counts",
    )


def profile_string_columns(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """Compute counts, the `k` most frequent values, lengths and ASCII character classes for each string column."""
    columns = columns or string_columns(df)
    summary = summarize_frequencies(
        value_frequencies(df, columns),
        [],
        k,
        "min(length(value.text)) AS min_length",
        "sum(n * length(value.text)) AS characters",
        "max(length(value.text)) AS max_length",
        *(
            f"bool_or(value.text RLIKE {literal(pattern)}) AS has_{name}"
            for name, pattern in _CHARACTER_CLASSES.items()
        ),
    )
    return for_every_column(summary, columns).selectExpr(
        "column_name",
        "nvl(n_null, 0) AS n_missing",
        "nvl(n_distinct, 0) AS n_distinct",
        *_top_values_exprs("text"),
        "min_length",
        "try_divide(characters, n_rows - n_null) AS mean_length",
        "max_length",
        *(f"nvl(has_{name}, false) AS has_{name}" for name in _CHARACTER_CLASSES),
    )


def profile_datetime_columns(
    df: DataFrame, columns: Sequence[str], k: int = 10
) -> DataFrame:
    """Compute counts, range and the `k` most frequent values for each date or timestamp column, as `timestamp_ntz`."""
    timestamps = df.select(*(named(name).cast("timestamp_ntz") for name in columns))
    field = slot_of(timestamps.schema[0].dataType)
    summary = summarize_frequencies(
        value_frequencies(timestamps, columns),
        [],
        k,
        f"min(value.{field}) AS earliest",
        f"max(value.{field}) AS latest",
    )
    return for_every_column(summary, columns).selectExpr(
        "column_name",
        "nvl(n_null, 0) AS n_missing",
        "nvl(n_distinct, 0) AS n_distinct",
        "earliest",
        "latest",
        "double(CAST(latest - earliest AS decimal(20, 6))) AS range_seconds",
        *_top_values_exprs(field),
    )


def _top_components(
    df: DataFrame, components: Mapping[str, Column], k: int
) -> DataFrame:
    pairs = (
        struct(lit(name).alias("component"), expr.alias("value"))
        for name, expr in components.items()
    )
    counts = (
        df.select(inline(array(*pairs)))
        .groupBy("component", "value")
        .agg(F.count("*").alias("n"))
    )
    return top_k(counts, ["component"], [desc("n"), "value"], k).select(
        "component", "rank", "value", "n"
    )


def profile_urls(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent schemes, hosts, paths, queries and fragments among values containing `://`."""
    return _top_components(
        df.where(named(column).contains("://")), parse_url(named(column)), k
    )


def profile_paths(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent parents, names, suffixes and stems among non-empty values."""
    return _top_components(df.where(named(column) != ""), parse_path(named(column)), k)
