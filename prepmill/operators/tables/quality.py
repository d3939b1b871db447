"""Data quality checks that flag low-information columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from prepmill.functions.columns import literal, numeric_columns, quote
from prepmill.operators.frequencies import (
    column_name,
    for_every_column,
    summarize_frequencies,
    value_frequencies,
)


@dataclass(frozen=True)
class QualityLimits:
    """Inclusive thresholds for flagging a column. Percentages are relative to all rows, including nulls."""

    missing_percent: float = 40
    constant_values: int = 2
    constant_percent: float = 98
    saturation_percent: float = 90
    frequency_ratio: float = 19
    unique_percent: float = 90


def check_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return one row of counts and quality flags per column and `by` group.

    - `na_flag`: too many nulls, empty strings, NaN or infinities (`n_missing`).
    - `needs_imputing`: a numeric column contains nulls.
    - `constant_flag`: the few most frequent values, counting null as a value, cover nearly all rows.
    - `saturation_flag`: the minimum or maximum value accounts for nearly all rows.
    - `near_zero_flag`: a numeric column is constant, has a high frequency ratio between its two most common values,
      or is almost entirely unique.
    """
    columns = list(columns or (name for name in df.columns if name not in by))
    summary = summarize_frequencies(
        value_frequencies(df, columns, by),
        by,
        max(limits.constant_values, 2),
        "sum(if(is_null OR value.text = '' OR abs(value.real) >= double('inf'), n, 0)) AS n_missing",
        "greatest(min(if(is_null, NULL, (value, n))).n, max(if(is_null, NULL, (value, n))).n) AS n_extreme",
    )
    summary = (
        summary.select("*", column_name(columns))
        if by
        else for_every_column(summary, columns)
    )
    numeric_cols = set(numeric_columns(df))
    summary = summary.selectExpr(
        "*",
        f"{literal([name in numeric_cols for name in columns])}[column_no] AS is_numeric",
        "sort_array(array_append(top.n, n_null), false) AS top_counts",
        "nvl(get(top, 0).n / get(top, 1).n, 0) AS top_ratio",
    )

    def meets_threshold(count_sql: str, percent: float) -> str:
        return f"nvl(100 * {count_sql} >= {percent} * n_rows, false)"

    top_total_sql = f"aggregate(slice(top_counts, 1, {limits.constant_values}), 0L, (a, b) -> a + b)"
    return summary.selectExpr(
        *map(quote, by),
        "column_name",
        "nvl(n_rows, 0) AS n_rows",
        "nvl(n_missing, 0) AS n_missing",
        "nvl(top_counts[0], 0) AS top_count",
        "is_numeric AND nvl(n_null, 0) > 0 AS needs_imputing",
        f"{meets_threshold('n_missing', limits.missing_percent)} AS na_flag",
        f"{meets_threshold(top_total_sql, limits.constant_percent)} AS constant_flag",
        f"{meets_threshold('n_extreme', limits.saturation_percent)} AS saturation_flag",
        "if(is_numeric, top_ratio, NULL) AS freq_ratio",
        "if(is_numeric, n_distinct / n_rows, NULL) AS unique_ratio",
        f"""is_numeric AND (nvl(n_distinct, 0) < 2 OR top_ratio >= {limits.frequency_ratio}
            OR {meets_threshold("n_distinct", limits.unique_percent)}) AS near_zero_flag""",
    )
