"""Helpers for stored results: previews, the schema catalog, and builds that are reused across runs."""

import logging
import math
from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import DoubleType, FloatType

from prepmill.functions.columns import columns_of_type, string_columns
from prepmill.operators.tables.cleaning import fill_constants
from prepmill.sources import files
from prepmill.sources.tables import local_table

CATALOG_SCHEMA = "dataset string, position int, column_name string, data_type string"


def preview(
    spark: SparkSession,
    path: str,
    file_format: str,
    order_by: Sequence[str] = (),
    rows: int = 100,
) -> DataFrame:
    """Return the first rows of a stored result for display, with each row also serialized in a `json` column.

    The schema is inferred. Periods in column names are replaced with underscores, null strings with 'null' and null
    floating-point values with NaN.
    """
    raw_df = spark.read.load(path, file_format, header=True, inferSchema=True)
    renamed_df = raw_df.toDF(*(name.replace(".", "_") for name in raw_df.columns))
    preview_df = (renamed_df.orderBy(*order_by) if order_by else renamed_df).limit(rows)
    fill_values = dict.fromkeys(string_columns(renamed_df), "null")
    fill_values |= dict.fromkeys(
        columns_of_type(renamed_df, FloatType, DoubleType), math.nan
    )
    return fill_constants(preview_df, fill_values).withColumn(
        "json", to_json(struct("*"), {"ignoreNullFields": "false"})
    )


def register_schema(catalog_path: str, dataset: str, df: DataFrame) -> None:
    """Append the names and types of the top-level columns of `df` to the catalog table at `catalog_path`."""
    catalog_rows = [
        (dataset, position, field.name, field.dataType.simpleString())
        for position, field in enumerate(df.schema)
    ]
    try:
        local_table(df.sparkSession, catalog_rows, CATALOG_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(catalog_path)
    except (Py4JJavaError, PySparkException) as error:
        raise OSError(
            f"cannot register {dataset}: the catalog at {catalog_path} cannot be written"
        ) from error


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(catalog_path)


def save_schema(df: DataFrame, path: str) -> None:
    """Write the schema as JSON that can be loaded with `StructType.fromJson`."""
    files.write_json(df.sparkSession, path, df.schema.jsonValue())


def report(summary_df: DataFrame, path: str) -> dict[str, Any]:
    """Save the metrics from a single-row summary as a JSON file, log them and return them."""
    metrics = summary_df.first().asDict()
    files.write_json(summary_df.sparkSession, path, metrics)
    logging.getLogger(__name__).info("%s: %s", path, metrics)
    return metrics


def reuse_or_build(
    spark: SparkSession, base_dir: str, build: Callable[[str], None]
) -> str:
    """Return the path of the latest build in `base_dir` if complete, or of a new one created by `build(path)`.

    A manifest next to each build summarizes its output. If the manifest is missing or no longer matches the files,
    that build is left untouched and a new one is created alongside it.
    """
    manifests = files.list_matching(spark, f"{base_dir}/build-[0-9]*.json")
    if manifests:
        path = manifests[-1].path.removesuffix(".json")
        if files.exists(spark, path) and files.read_json(
            spark, manifests[-1].path
        ) == files.get_content_summary(spark, path):
            return path
    existing_ids = (
        int(entry.name.removesuffix(".json")[-5:])
        for entry in files.list_matching(spark, f"{base_dir}/build-[0-9]*")
    )
    path = files.qualify_path(
        spark, f"{base_dir}/build-{max(existing_ids, default=-1) + 1:05d}"
    )
    build(path)
    staged_manifest = f"{base_dir}/_{path.rsplit('/', 1)[1]}.json"
    files.write_json(spark, staged_manifest, files.get_content_summary(spark, path))
    files.commit_staged(spark, staged_manifest, f"{path}.json")
    return path
