"""Helpers for column names, type checks and missing values.

Operators that repeat an expression for every column of a wide table build it as a SQL string, which takes a single
JVM call. Use `quote` and `literal` to escape identifiers and values in those strings.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)


def quote(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote(name))


def literal(value: str | int | float | Sequence | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Sequence):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, NumericType)


def string_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, StringType)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value.cast("double")) < math.inf


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true for rows where all of the columns are non-null."""
    return expr(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns) or "true"
    )


def _is_missing_sql(field: StructField, include_blanks: bool) -> str:
    name = quote(field.name)
    if include_blanks and isinstance(field.dataType, StringType):
        return f"{name} IS NULL OR {name} = ''"
    if include_blanks and isinstance(field.dataType, (FloatType, DoubleType)):
        return f"{name} IS NULL OR abs({name}) >= double('inf')"
    return f"{name} IS NULL"


def _balanced_sum(terms: Sequence[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def count_missing_cells(
    fields: Sequence[StructField], include_blanks: bool = False
) -> Column:
    """Count the nulls in each row. With `include_blanks`, also count empty strings, NaN and infinite values."""
    return expr(
        _balanced_sum(
            [f"int({_is_missing_sql(field, include_blanks)})" for field in fields]
        )
    )


def evaluate_once(value: Column) -> Column:
    """Evaluate `value` once per row. Must be used as a top-level column of a projection.

    Catalyst inlines a projected expression into every filter and lambda that references it. A generator blocks that
    inlining, so an expensive parse runs only once.
    """
    return explode(array(value))
