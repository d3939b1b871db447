"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages but the last preserve the
input schema and recompute `n_chars` for any text they modify. Empty input produces empty output.

Unless the session sets its own limit, Arrow batches sent to Python are capped at 4 MiB. With Spark's default, the JVM
and Python both retain buffers that add up to several hundred megabytes of executor off-heap memory over five stages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from prepmill.llm.documents import unique_column_name
from prepmill.llm.line_templates import TemplateTree
from prepmill.llm.queries import fit_language_identifier, pack_documents
from prepmill.llm.secret_scan import redact, scan_secrets
from prepmill.llm.simhash import SimHash
from prepmill.operators.sizing import repartition_if_small
from prepmill.sources.tables import read_table
from prepmill.workspace import materialize

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def _update_char_count(docs: DataFrame, is_modified: Column) -> DataFrame:
    return docs.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language identifier, including those whose text is null or has no letters."""
    _set_default_arrow_batch_size(spark)
    return repartition_if_small(docs).where(
        ~fit_language_identifier(docs).identify(col("text"))["rejected"]
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines matching a recurring template only in its first document, and drop documents left blank by this."""
    dropped_col = unique_column_name(docs, "dropped_lines")
    is_modified = size(dropped_col) > 0
    cleaned = TemplateTree().drop_recurring(docs, output=dropped_col)
    return _update_char_count(
        cleaned.where(~is_modified | col("text").rlike(r"\S")), is_modified
    ).drop(dropped_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    _set_default_arrow_batch_size(spark)
    return SimHash(shingle_words=3, max_distance=3).drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, except example values shared by many sources. No documents are dropped."""
    secrets_col = unique_column_name(docs, "secrets")
    scanned = scan_secrets(docs, owner="source", output=secrets_col)
    redacted = scanned.withColumn("text", redact(col("text"), col(secrets_col)))
    return _update_char_count(redacted, size(secrets_col) > 0).drop(secrets_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return their chunks, each with its token IDs and position in a packed sequence."""
    _set_default_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read.

    The session's Arrow batch size setting is restored afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    original_batch_size = spark.conf.get(_MAX_BATCH_BYTES_CONF, None)
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    finally:
        if original_batch_size is None:
            spark.conf.unset(_MAX_BATCH_BYTES_CONF)
    return docs
