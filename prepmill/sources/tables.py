"""Read named Parquet tables from a data directory and create small DataFrames from local values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_uploads(spark: SparkSession, data_dir: str, upload_folder: str) -> DataFrame:
    """Read `line_id`, `path` and `line` from the `upload_lines` table, filtered to one upload folder."""
    lines_df = read_table(spark, data_dir, "upload_lines")
    return lines_df.where(lines_df["folder"] == upload_folder).select(
        "line_id", "path", "line"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a streaming file source."""
    # Spark treats a plain path as a partitioned directory; a glob also matches a single-file table.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(pattern)
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
