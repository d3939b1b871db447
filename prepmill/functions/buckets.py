"""Bucketing by explicit bin edges or by hash, including hashed feature crosses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import conv, expr, lit, md5, pmod, substring, xxhash64

from prepmill.functions.columns import literal, quote

# Larger search trees generate code too long for the JVM to optimize. Wrapping them in a lambda bypasses codegen.
_MAX_INLINE_EDGES = 32


def _binary_search_sql(value_sql: str, edges: Sequence[float], offset: int) -> str:
    if not edges:
        return str(offset)
    mid = len(edges) // 2
    left_sql = _binary_search_sql(value_sql, edges[:mid], offset)
    right_sql = _binary_search_sql(value_sql, edges[mid + 1 :], offset + mid + 1)
    return f"CASE WHEN {value_sql} < {literal(edges[mid])} THEN {left_sql} ELSE {right_sql} END"


def _binary_search_array(values: str, edges: Sequence[float]) -> Column:
    return expr(
        f"transform({values}, _x -> CASE WHEN _x IS NOT NULL THEN {_binary_search_sql('_x', edges, 0)} END)"
    )


def bucketize(col_name: str, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending `edges` at or below the value. Buckets are left-closed."""
    value_sql = quote(col_name)
    if len(edges) > _MAX_INLINE_EDGES:
        return _binary_search_array(f"array({value_sql})", edges)[0]
    return expr(
        f"CASE WHEN {value_sql} IS NOT NULL THEN {_binary_search_sql(value_sql, edges, 0)} END"
    )


def bucketize_array(col_name: str, edges: Sequence[float]) -> Column:
    """Apply `bucketize` to each element of an array column."""
    return _binary_search_array(quote(col_name), edges)


def hash_bucket(num_buckets: int, *values: Column | str) -> Column:
    """Hash a single value or a feature cross to a deterministic bucket in [0, num_buckets)."""
    return pmod(xxhash64(*values), lit(num_buckets)).cast("int")


def md5_mod_100(number: Column) -> Column:
    """Return the MD5 of a number's decimal string, interpreted as an unsigned 128-bit integer, modulo 100."""
    digest = md5(number.cast("string"))
    words = (
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    )
    return reduce(lambda acc, word: (acc * (1 << 32) + word) % 100, words, lit(0))
