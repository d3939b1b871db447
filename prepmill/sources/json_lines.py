"""Read and write JSON: strict parsing, records with a fixed schema, and prediction requests."""

import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    base64,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    replace,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from prepmill.functions.arrays import let
from prepmill.functions.columns import named, evaluate_once
from prepmill.functions.json_values import as_list, as_object, as_type
from prepmill.kernels.listed_json import iter_json_array_elements
from prepmill.kernels.oversized_json import abridge
from prepmill.operators.sizing import rebalance
from prepmill.sources import files

LONG_STRINGS = "_long_strings"

_ENTRIES_PER_BATCH = 64


def _parse_strict(text: Column) -> Column:
    # Spark's parser stops after the first value, so wrap the text in an array with its own hash as a sentinel.
    # Any trailing content either makes the array invalid or keeps the sentinel from being its second element.
    sentinel = xxhash64(text)
    wrapped = as_list(
        try_parse_json(
            concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
        )
    )
    return let(
        wrapped,
        lambda pair: when(
            (size(pair) == 2) & (get(pair, 1).try_cast("bigint") == sentinel), pair[0]
        ),
    )


def with_json(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Parse `column` into the variant `output_column`, which is null unless the text is exactly one JSON value.

    For duplicate object keys, the last value is kept. Parsing runs in the JVM. The few rows that fail there use a
    fallback parser with no limits on nesting depth or on string and number length, which moves long strings to the
    added `LONG_STRINGS` column. Pass every string extracted from the variant through `restore_long_string`.
    """
    result_type = pa.struct(
        [("text", pa.string()), ("strings", pa.map_(pa.string(), pa.string()))]
    )

    @arrow_udf("text string, strings map<string, string>")
    def abridge_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(abridge, texts.to_numpy(zero_copy_only=False)), result_type)

    parsed_df = df.withColumn(
        output_column, evaluate_once(_parse_strict(named(column)))
    )
    fallback_df = parsed_df.withColumn(
        "_abridged",
        evaluate_once(abridge_udf(when(isnull(output_column), named(column)))),
    )
    result_columns = {
        output_column: coalesce(output_column, try_parse_json("_abridged.text")),
        LONG_STRINGS: col("_abridged.strings"),
    }
    return fallback_df.withColumns(result_columns).drop("_abridged")


def restore_long_string(string: Column) -> Column:
    """Return the full key or string value from a `with_json` variant, resolving any `LONG_STRINGS` placeholder."""
    return coalesce(col(LONG_STRINGS)[string], string)


def parse_json_records(
    lines: DataFrame, schema: str, column: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Parse strings that hold a JSON object or an array of objects; return the records and the rejected rows.

    Each record has the other columns of `lines`, its `record_no` within the string and the fields of `schema`.
    Missing fields and fields of the wrong type are null, and unknown fields are ignored.
    """
    value = col("_value")
    objects = transform(coalesce(as_list(value), array(value)), as_object)
    parsed = with_json(lines, column, "_value").withColumn(
        "_objects", evaluate_once(objects)
    )
    is_valid = forall("_objects", lambda obj: obj.isNotNull())
    other_columns = [named(name) for name in lines.columns if name != column]
    records = parsed.where(is_valid).select(
        "*", posexplode("_objects").alias("record_no", "_record")
    )

    def extract_field(field: StructField) -> Column:
        field_value = as_type(col("_record")[field.name], field.dataType.simpleString())
        return (
            restore_long_string(field_value)
            if isinstance(field.dataType, StringType)
            else field_value
        ).alias(field.name)

    fields = map(extract_field, StructType.fromDDL(schema))
    reason = (
        when(value.isNull(), "not JSON")
        .otherwise("not an object or a list of objects")
        .alias("error")
    )
    return records.select(*other_columns, "record_no", *fields), parsed.where(
        ~is_valid
    ).select(*other_columns, column, reason)


def read_listed_objects(
    spark: SparkSession, path: str, key: str, schema: str
) -> DataFrame:
    """Read one row per object in the array under each JSON file's top-level `key`. Malformed files raise an error.

    Files can be of any size: array elements are streamed out, then rebalanced across tasks and parsed with `schema`.
    """

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            fs, fs_path = files.get_arrow_file_system(file_path)
            with io.TextIOWrapper(fs.open_input_stream(fs_path), "utf-8-sig") as stream:
                for entries in batched(
                    iter_json_array_elements(stream, key), _ENTRIES_PER_BATCH
                ):
                    yield pa.record_batch({"entry": entries})

    entries = rebalance(
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(extract_entries, "entry string")
    )
    return entries.select(
        inline(array(from_json("entry", schema, {"mode": "FAILFAST"})))
    )


def write_requests(
    df: DataFrame,
    path: str,
    payload: Column,
    key: Column | None = None,
    field: str = "bytes",
    compression: str | None = None,
) -> None:
    """Write one JSON line per non-null payload: `{"b64": ...}`, or `{"key": ..., field: {"b64": ...}}` with a key."""
    rows = df.select(payload.alias("_payload"), lit(key).cast("string").alias("key"))
    # Spark breaks long base64 text into MIME lines unless the session is configured otherwise.
    encoded = struct(replace(base64("_payload"), lit("\r\n")).alias("b64"))
    request = encoded if key is None else struct("key", encoded.alias(field))
    non_null_payload = explode(array_compact(array("_payload")))
    rows.withColumn("_payload", non_null_payload).select(to_json(request)).write.text(
        path, compression=compression
    )


def read_requests(spark: SparkSession, path: str, field: str = "bytes") -> DataFrame:
    """Read keyed requests written by `write_requests` as (`key`, `b64`)."""
    lines = spark.read.schema(f"key string, {field} struct<b64 string>").json(
        path, mode="FAILFAST"
    )
    return lines.select("key", f"{field}.b64")
