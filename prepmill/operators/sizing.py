"""Size-based heuristics for broadcasting a table and choosing its partition count."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from prepmill.functions.columns import quote
from prepmill.sources import files

MAX_BROADCAST_BYTES_CONF = "spark.prepmill.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 << 20
_SPLIT_BYTES = 128 << 20
_MAX_FILES_TO_SIZE = 64
_WORD_BYTES_SQL = "8L"


def _bytes_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        return f"{_WORD_BYTES_SQL} + nvl(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                _WORD_BYTES_SQL,
                *(
                    _bytes_sql(f"{expr}.{quote(field.name)}", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        element_bytes = _bytes_sql("_item", dtype.elementType)
        if element_bytes == _WORD_BYTES_SQL:
            return f"{_WORD_BYTES_SQL} * (1 + nvl(array_size({expr}), 0))"
        return f"nvl(aggregate({expr}, {_WORD_BYTES_SQL}, (_sum, _item) -> _sum + {element_bytes}), {_WORD_BYTES_SQL})"
    return _WORD_BYTES_SQL


def row_bytes(df: DataFrame) -> Column:
    """Return an expression for the uncompressed size in bytes of each row of `df`."""
    return F.expr(
        " + ".join(
            [
                _WORD_BYTES_SQL,
                *(_bytes_sql(quote(field.name), field.dataType) for field in df.schema),
            ]
        )
    )


def measure_bytes(df: DataFrame) -> int:
    """Return the total size in bytes, measured by a scan rather than estimated from the query plan."""
    return df.select(F.sum(row_bytes(df))).collect()[0][0] or 0


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum size in bytes for a broadcast table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, overhead_factor: int = 1) -> bool:
    """Return whether `df` fits the broadcast limit, assuming it takes `overhead_factor` times its size in memory.

    A large table is rejected on row count alone, without reading any values.
    """
    max_bytes = broadcast_limit(df.sparkSession) // overhead_factor
    if (
        len(df.inputFiles()) >= _MAX_FILES_TO_SIZE
        and 8 * len(df.columns) * df.count() > max_bytes
    ):
        return False
    return measure_bytes(df) <= max_bytes


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _has_few_small_files(df: DataFrame, file_limit: int) -> bool:
    """Return whether `df` reads fewer than `file_limit` files, together too small to give every core an input split."""
    spark, paths = df.sparkSession, df.inputFiles()
    if not 0 < len(paths) < min(file_limit, _MAX_FILES_TO_SIZE):
        return False
    return (
        sum(files.size(spark, unquote(path)) for path in paths)
        < spark.sparkContext.defaultParallelism * _SPLIT_BYTES
    )


def task_count(df: DataFrame) -> int:
    """Choose a task or shard count for `df`: one per core for small inputs, otherwise the shuffle partition count."""
    spark = df.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if _has_few_small_files(df, _MAX_FILES_TO_SIZE)
        else shuffle_partition_count(spark)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if _has_few_small_files(df, num_cores) else df


def rebalance(df: DataFrame) -> DataFrame:
    """Repartition shuffle output before expensive per-row work. Spark sizes partitions by bytes, not compute cost."""
    return df.repartition(task_count(df))
