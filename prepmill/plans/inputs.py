"""Shared input loaders for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from prepmill.operators.models.stored import ModelRepository
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.text.wordpieces import WordPieces
from prepmill.operators.vision.images import ImageShape
from prepmill.sources.tables import read_table

THUMBNAIL = ImageShape(channels=3, height=8, width=8)


def load_model_repository(spark: SparkSession, data_dir: str) -> ModelRepository:
    return ModelRepository(read_table(spark, data_dir, "model_store"))


def load_word_pieces(spark: SparkSession, data_dir: str) -> WordPieces:
    return WordPieces(load_model_repository(spark, data_dir).vocabulary("wordpieces"))


def read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def read_comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read comment IDs and bodies, deduplicating comments that were dumped more than once."""
    return repartition_if_small(
        read_table(spark, data_dir, "forum_comments")
        .select("comment_id", "body")
        .distinct()
    )


def read_valid_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the photos, filtering out those whose pixel data is null or has the wrong length."""
    return read_table(spark, data_dir, "photos").where(THUMBNAIL.fits())
