"""Training target generation, post-processing and evaluation for an object detector."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from prepmill.functions.boxes import CORNERS, Box
from prepmill.functions.columns import evaluate_once
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.vision import anchors, annotations
from prepmill.operators.vision.average_precision import detection_summary
from prepmill.operators.vision.suppression import (
    NonMaxSuppression,
    final_detections,
    voted_detections,
)
from prepmill.sources.tables import read_table
from prepmill.workspace import materialize, scratch_path


def export_annotations(photos: DataFrame, output: str) -> DataFrame:
    """Write a JSON dataset of `annotations`, `images` and `categories` to `output`, and return the annotations."""
    annotations_df = materialize(annotations.annotation_rows(photos))
    export_columns = (
        "annotation_id AS id",
        "image_id",
        "category_id",
        "array(x, y, w, h) AS bbox",
        "area",
        "int(is_crowd) AS iscrowd",
    )
    annotations_df.selectExpr("kind", *export_columns, "score").write.partitionBy(
        "kind"
    ).json(f"{output}/annotations")
    photos.selectExpr("image_id AS id", "height", "width").write.json(
        f"{output}/images"
    )
    annotations_df.selectExpr("category_id AS id").distinct().write.json(
        f"{output}/categories"
    )
    return annotations_df


def _read_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "photos"))


def annotation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ground-truth and detected boxes as numbered annotations."""
    return export_annotations(
        read_table(spark, data_dir, "photos"), scratch_path(spark, "annotations")
    )


def detector_anchor_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anchors matched to a ground-truth box with their regression offsets, and write match counts per photo."""
    matches = materialize(anchors.match_anchors(_read_photos(spark, data_dir)))
    anchors.matched_counts(matches).write.json(scratch_path(spark, "matched-anchors"))
    return anchors.anchor_targets(matches)


def proposal_anchor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 256 anchors per photo for a region proposal network: up to half with IoU >= 0.7, the rest below 0.3."""
    return anchors.sample_anchors(
        anchors.match_anchors(
            _read_photos(spark, data_dir), match_iou=0.7, background_iou=0.3
        )
    )


def detection_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve average precision and recall metrics for the raw detections."""
    return detection_summary(_read_photos(spark, data_dir))


def detections_suppress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo's final detections after per-label non-maximum suppression."""
    return final_detections(_read_photos(spark, data_dir)).drop(*CORNERS)


def region_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate region proposals from all raw boxes of each photo using class-agnostic NMS at IoU 0.7."""
    nms = NonMaxSuppression(
        0.7,
        min_score=-math.inf,
        max_candidates=math.inf,
        max_detections=math.inf,
        within=None,
    )
    return final_detections(_read_photos(spark, data_dir), nms).drop("label")


def detections_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine each final detection by box voting over the raw boxes that overlap it."""
    return voted_detections(_read_photos(spark, data_dir))


def box_crop_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 75% central crop and a flip to the ground-truth boxes, keeping those still larger than 4 pixels."""
    return annotations.crop_objects(
        read_table(spark, data_dir, "photos"),
        (0.125, 0.125, 0.875, 0.875),
        mirror=True,
        min_side=4,
    )


def box_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three jittered copies of each ground-truth box, clipped to the photo, for training a box refiner."""
    photos = read_table(spark, data_dir, "photos")
    boxes = photos.select(
        "image_id",
        "height",
        "width",
        inline(annotations.ground_truth_boxes(crowds=False)),
    )
    copies = boxes.selectExpr("*", "explode(sequence(0, 2)) AS copy_no")
    jittered = copies.withColumns(
        Box.of().jittered(0.025, 0, "image_id", "no", "copy_no").by_name()
    )
    clipped_box = Box.of().clipped((0, 0, col("height") - 1, col("width") - 1))
    return jittered.select(
        "image_id",
        col("no").alias("object_no"),
        "copy_no",
        "label",
        *clipped_box.columns(),
    )


def box_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each detection with every ground-truth box it overlaps."""
    return annotations.overlapping_pairs(_read_photos(spark, data_dir))


def box_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep confident, in-bounds detections larger than 8 pixels and at least half covered by a ground-truth box."""

    def is_valid(candidate: Column) -> Column:
        box = Box.of(candidate)
        return (
            (candidate["score"] > 0.5)
            & box.larger_than(8)
            & box.within((0, 0, col("height"), col("width")))
        )

    photos = read_table(spark, data_dir, "photos").withColumn(
        "truths", evaluate_once(annotations.ground_truth_boxes(crowds=False))
    )
    filtered_boxes = annotations.covered_boxes(
        F.filter(annotations.detected_boxes(), is_valid), col("truths"), 0.5
    )
    return photos.select("image_id", inline(filtered_boxes)).selectExpr(
        "image_id", "no AS candidate_no", "label", "double(score)"
    )


def box_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest box enclosing all ground-truth boxes of each photo."""
    return annotations.enclosing_boxes(read_table(spark, data_dir, "photos"))


def proposal_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 512 labelled proposals per photo, at most a quarter of them positive."""
    return annotations.sample_proposals(_read_photos(spark, data_dir))
