"""Parse raw uploads and requests into typed tables, and export tables to interchange formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepmill.functions.patterns import extract_named_groups
from prepmill.operators.models.requests import parse_typed_cells
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.tables.cleaning import prepare_table
from prepmill.sources.delimited import detect_delimiters
from prepmill.sources.json_lines import (
    parse_json_records,
    read_requests,
    write_requests,
)
from prepmill.sources.records import read_records, write_balanced
from prepmill.sources.results import read_catalog, register_schema
from prepmill.sources.tables import read_table, read_uploads
from prepmill.sources.xml_documents import extract_tags
from prepmill.workspace import scratch_path

SERVER_LOG_PATTERN = (
    r"%{UTC_TIME:time} %{CAPITALS:level} %{IPV4:client} %{CAPITALS:verb} %{PATH:route} "
    r"(?<status>[0-9]{3}) (?<millis>[0-9]+(?:\.[0-9]+)?)ms"
)


def detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the field delimiter of each uploaded file using all of its lines."""
    return detect_delimiters(read_table(spark, data_dir, "upload_lines"))


def json_records_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded JSON house records with a fixed schema and prepare them for training.

    Rejected lines are written to a separate path.
    """
    schema = "id bigint, neighborhood string, lotarea int, yearbuilt int, saleprice int"
    records, rejected = parse_json_records(
        read_uploads(spark, data_dir, "records").drop("path"), schema
    )
    rejected.write.json(scratch_path(spark, "rejected-records"))
    return prepare_table(records, casts={"saleprice": "double"})


def request_typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the cells of requests that declare their own column names and types."""
    return parse_typed_cells(
        repartition_if_small(
            read_table(spark, data_dir, "predict_requests")
            .select("request_id", "body")
            .distinct()
        )
    )


def xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the town, price, rooms and location of each listing in the uploaded XML feeds."""
    return extract_tags(
        repartition_if_small(read_uploads(spark, data_dir, "feeds").drop("path")),
        "line",
        ["town", "price", "room", "geo"],
    )


def log_pattern_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded server log line into its seven fields."""
    return read_uploads(spark, data_dir, "logs").select(
        "line_id", *extract_named_groups(col("line"), SERVER_LOG_PATTERN)
    )


def example_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the photos to eight balanced record shards and read them back with an explicit schema and defaults."""
    valid_objects_sql = (
        "filter(objects, o -> o.label IS NOT NULL AND o.ymin IS NOT NULL)"
    )
    photos = read_table(spark, data_dir, "photos").selectExpr(
        "image_id",
        "class_id",
        "uri",
        "pixels",
        f"{valid_objects_sql}.label AS labels",
        f"{valid_objects_sql}.ymin AS ymins",
    )
    prefix = f"{scratch_path(spark, 'records')}/photos"
    write_balanced(photos, prefix, photos.columns, shards=8)
    schema = "image_id bigint, class_id bigint, uri string, pixels binary, labels array<bigint>, ymins array<float>"
    return read_records(
        spark,
        f"{prefix}-*",
        schema,
        defaults={"class_id": -1, "uri": "", "pixels": b""},
    )


def photo_request_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the photos as JSON Lines requests for batch prediction and read the files back."""
    path = scratch_path(spark, "photo-requests")
    write_requests(
        read_table(spark, data_dir, "photos"),
        path,
        col("pixels"),
        col("image_id"),
        "image_bytes",
    )
    return read_requests(spark, path, "image_bytes").withColumnRenamed(
        "key", "request_key"
    )


def schema_catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the schemas of four datasets in a new catalog table and return it."""
    catalog_path = scratch_path(spark, "catalog")
    for name in ("dwellings", "ratings", "forum_comments", "movies"):
        register_schema(catalog_path, name, read_table(spark, data_dir, name))
    return read_catalog(spark, catalog_path)
