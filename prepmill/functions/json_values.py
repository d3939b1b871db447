"""Strict casts for parsed JSON values (variants). Each returns null on a type mismatch.

Spark's built-in casts are lenient: they coerce the string "7" to a number and the number 7 to a string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, substring_index, when


def as_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def as_list(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column, dtype: str = "bigint") -> Column:
    """Cast a number to `dtype` if it is in range and was written without a fraction or exponent."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(dtype))


def as_number(value: Column) -> Column:
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double"))


def as_type(value: Column, dtype: str) -> Column:
    """Apply the strict cast for the given SQL type name."""
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return as_integer(value, dtype)
    return {
        "string": as_text,
        "boolean": as_boolean,
        "double": as_number,
        "float": as_number,
    }[dtype](value).cast(dtype)
