"""Preprocess photo thumbnails for image classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)

from prepmill.functions.text import strip
from prepmill.operators.lookups import ListLookup
from prepmill.operators.models.scoring import margins
from prepmill.operators.models.stored import Model
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.vision.images import augment, resize_and_crop
from prepmill.plans.inputs import (
    THUMBNAIL,
    load_model_repository,
    read_valid_thumbnails,
)
from prepmill.sources.records import write_shuffled
from prepmill.sources.results import report
from prepmill.sources.tables import read_table
from prepmill.workspace import materialize, scratch_path

# Per-channel RGB means of natural images.
CHANNEL_MEANS = (123.68, 116.78, 103.94)


def write_embedding_records(
    photos: DataFrame,
    vocabulary: DataFrame,
    embedder: Model,
    output: str,
    uri_prefix: str = "gs://",
    n_shards: int | None = None,
) -> DataFrame:
    """Write each readable photo's label ids and embedding to shards, and report counts of skipped data.

    `vocabulary` holds the label names as (`position`, `entry`). Unknown tags are dropped, but their photo is kept.
    """
    label_names = vocabulary.withColumn("name", strip(col("entry"))).where("name != ''")
    label_lookup = ListLookup(
        label_names.groupBy("name").agg(F.max("position").cast("int"))
    )
    labelled = label_lookup.apply(
        photos, transform("tags", strip), "label_ids"
    ).withColumns(
        {
            "label_ids": sort_array(array_compact("label_ids")),
            "located": coalesce(col("uri").startswith(uri_prefix), lit(False)),
            "readable": length("pixels").eqNullSafe(len(embedder.features)),
        }
    )
    counters = labelled.selectExpr(
        "count(*) AS rows",
        "count_if(NOT located) AS invalid_uris",
        "nvl(sum(if(located, size(tags) - size(label_ids), 0)), 0) AS unknown_labels",
        "count_if(located AND size(label_ids) = 0) AS unlabelled_images",
        "count_if(located AND NOT readable) AS unreadable_images",
    )
    report(counters, f"{output}/counters.json")
    embedding = margins(embedder, col("pixels")).alias("embedding")
    records = materialize(
        labelled.where("located AND readable").select(
            "image_id", "uri", "label_ids", embedding
        )
    )
    write_shuffled(records, f"{output}/photos", records.columns, ["image_id"], n_shards)
    return records


def photo_embedding_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the readable photos with the stored model and return them with their label ids."""
    repository = load_model_repository(spark, data_dir)
    vocabulary = repository.vocabulary_table("photo_tags")
    embedder = repository.model("photo_embedder")
    return write_embedding_records(
        read_table(spark, data_dir, "photos"),
        vocabulary,
        embedder,
        scratch_path(spark, "embeddings"),
    )


def photo_resize_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each thumbnail to 16 pixels, take a 14-pixel central crop and subtract the channel means."""
    cropped = resize_and_crop(col("pixels"), THUMBNAIL, 16, 14, CHANNEL_MEANS)
    return repartition_if_small(read_valid_thumbnails(spark, data_dir)).select(
        "image_id", cropped.alias("image")
    )


def photo_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment every thumbnail with a random shift and flip for each of two epochs."""
    images = read_valid_thumbnails(spark, data_dir).select("image_id", "pixels")
    return augment(images, "image_id", THUMBNAIL, epochs=2).drop("scale")
