"""Predefined queries that run the corpus operators with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from prepmill.llm.byte_bpe import BytePairCodec
from prepmill.llm.compression_quality import CompressionClassifier
from prepmill.llm.harmonic_packing import HarmonicPacker
from prepmill.llm.language_id import LanguageIdentifier
from prepmill.llm.line_templates import TemplateTree
from prepmill.llm.norm_buckets import NormBucketSearch, quantize
from prepmill.llm.secret_scan import RULES, scan_secrets
from prepmill.llm.simhash import SimHash
from prepmill.llm.token_ids import count_ids, load_tokenizer, vocabulary_path
from prepmill.operators.sizing import repartition_if_small
from prepmill.sources.tables import read_table

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Fit the default language identifier on the `lang` labels of the training split."""
    return LanguageIdentifier.fit(docs.where(~is_held_out()))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack document chunks into 2048-token sequences using the default tokenizer, with an `ids_crc32` per chunk."""
    encode = load_tokenizer(docs.sparkSession, vocabulary_path(PACKING_TOKENIZER_FILE))
    chunks = HarmonicPacker(capacity=2048).pack(docs, encode, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ("sequence_id", "offset", "size_class")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols, "ids"
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)
    )


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents and report the dropped line numbers."""
    cleaned = TemplateTree().drop_recurring(_read_documents(spark, data_dir))
    return cleaned.withColumn("n_dropped", size("dropped_lines"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of those spans, all spans, and spans by verdict.

    Each span covers a rule's full match. The `source` column is used as the document's owner.
    """

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(span["match_start"], span["rule_no"], text.alias("text"))

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(
        _read_documents(spark, data_dir, "source"), owner="source"
    ).select(
        "doc_id",
        *(
            size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            format_spans(filter_spans("verdict", name)).alias(f"{name}_spans")
            for name in ("live", "shared", "example")
        ),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec.load(spark, vocabulary_path(BYTE_RANKS_FILE))
    return codec.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        count_ids(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training split and predict each document's probability of being high quality."""
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", "quality")
    )
    model = CompressionClassifier.fit(read_table(spark, data_dir, "documents"), labels)
    scored = _read_documents(spark, data_dir).select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and a low-confidence flag."""
    model = fit_language_identifier(read_table(spark, data_dir, "documents"))
    predictions = _read_documents(spark, data_dir).select(
        "doc_id", model.identify(col("text")).alias("found")
    )
    language = col("found.language").alias("lang_pred")
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        language,
        "found.score",
        "found.rejected",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, after quantizing to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 64)
    )
    neighbours = NormBucketSearch(k=20).search(
        vectors.where(col("vec_id") % 20 == 0), vectors
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its connected component (Hamming distance <= 3)."""
    groups = SimHash(shingle_words=3, max_distance=3).groups(
        _read_documents(spark, data_dir)
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")
