"""Operators on per-photo box arrays: `objects` (normalized ground truth) and `candidates` (detections in pixels).

Boxes are never compared across photos, so the work stays within each photo's row and needs no shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    exists,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from prepmill.functions.boxes import CORNERS, Box
from prepmill.functions.columns import evaluate_once
from prepmill.functions.draws import random_bits
from prepmill.operators.ordering import running_totals

_OBJECT_FIELDS = ("label", "is_crowd", "area")
_CANDIDATE_FIELDS = ("label", "score")


def _complete_boxes(boxes_col: str, fields: Sequence[str]) -> Column:
    """Return the boxes with no null fields, each with its original index `no` and its corners cast to double."""
    values = [
        *(f"b.{field} AS {field}" for field in fields),
        *(f"double(b.{corner}) AS {corner}" for corner in CORNERS),
    ]
    not_null = " AND ".join(f"b.{field} IS NOT NULL" for field in (*fields, *CORNERS))
    return expr(
        f"filter(transform({boxes_col}, (b, no) -> (no AS no, {', '.join(values)})), b -> {not_null})"
    )


def _drop_degenerate_boxes(boxes: Column) -> Column:
    return F.filter(boxes, lambda box: Box.of(box).larger_than(0))


def _to_pixel_coords(box: Box) -> Box:
    return box.scaled(col("height"), col("width"))


def ground_truth_boxes(
    transform: Callable[[Box], Box] = _to_pixel_coords,
    crowds: bool = True,
    proper: bool = True,
) -> Column:
    """Return a photo's objects with no null fields, converted by `transform` (to pixels by default).

    If `proper` is set, drop boxes that are degenerate after the conversion.
    """

    def transform_box(box: Column) -> Column:
        return struct(
            *(box[name].alias(name) for name in ("no", *_OBJECT_FIELDS)),
            *transform(Box.of(box)).columns(),
        )

    boxes = _complete_boxes("objects", _OBJECT_FIELDS)
    boxes = F.transform(
        boxes if crowds else F.filter(boxes, lambda box: ~box["is_crowd"]),
        transform_box,
    )
    return _drop_degenerate_boxes(boxes) if proper else boxes


def detected_boxes(proper: bool = True) -> Column:
    """Return a photo's candidates with no null fields, dropping degenerate boxes if `proper` is set."""
    boxes = _complete_boxes("candidates", _CANDIDATE_FIELDS)
    return _drop_degenerate_boxes(boxes) if proper else boxes


def select_truths_and_detections(photos: DataFrame, crowds: bool = True) -> DataFrame:
    """Select the non-degenerate `truths` and `detections` for each `image_id`, in pixel coordinates."""
    box_lists = struct(
        ground_truth_boxes(crowds=crowds).alias("truths"),
        detected_boxes().alias("detections"),
    )
    return photos.select("image_id", inline(array(box_lists)))


def enclosing_boxes(
    photos: DataFrame, default: Sequence[float] = (0.0, 0.0, 1.0, 1.0)
) -> DataFrame:
    """Return each photo's `n_boxes` and the smallest box enclosing its objects, or `default` if it has none."""
    boxes = photos.select(
        "image_id", _complete_boxes("objects", _OBJECT_FIELDS).alias("boxes")
    )
    corner_specs = zip(CORNERS, ("min", "min", "max", "max"), default)
    corners = (
        f"nvl(array_{agg}(boxes.{name}), {fallback}) AS {name}"
        for name, agg, fallback in corner_specs
    )
    return boxes.selectExpr("image_id", "size(boxes) AS n_boxes", *corners)


def crop_objects(
    photos: DataFrame,
    window: Sequence[float],
    mirror: bool = False,
    min_side: float = 0,
) -> DataFrame:
    """Crop non-crowd objects to a normalized `window`; return those with sides above `min_side`, in crop pixels."""
    top, left, _, right = window

    def to_crop_coords(box: Box) -> Box:
        cropped = _to_pixel_coords(box.clipped(window).shifted(-top, -left))
        return cropped.mirrored(col("width") * (right - left)) if mirror else cropped

    rows = photos.select(
        "image_id",
        inline(ground_truth_boxes(to_crop_coords, crowds=False, proper=False)),
    )
    return rows.where(Box.of().larger_than(min_side)).selectExpr(
        "image_id", "no AS object_no", "label", *CORNERS
    )


def overlapping_pairs(photos: DataFrame) -> DataFrame:
    """Return one row of overlap metrics for each intersecting object-candidate pair in a photo."""
    truth = Box.of(col("truth"))
    detection = Box.of(col("found"))
    objects = select_truths_and_detections(photos).select(
        "image_id", "detections", explode("truths").alias("truth")
    )
    overlapping = F.filter(
        "detections", lambda candidate: truth.overlaps(Box.of(candidate))
    )
    intersection = truth.intersection(detection)
    return objects.select(
        "image_id", "truth", explode(overlapping).alias("found")
    ).select(
        "image_id",
        col("truth.no").alias("object_no"),
        col("found.no").alias("candidate_no"),
        intersection.alias("intersection"),
        truth.iou(detection).alias("iou"),
        (intersection / detection.area).alias("ioa"),
        truth.corner_distance(detection).alias("corner_distance"),
    )


def covered_boxes(boxes: Column, others: Column, min_ioa: float) -> Column:
    """Return the boxes whose intersection over area (IoA) with any one of `others` is at least `min_ioa`."""

    def is_covered(box: Box) -> Column:
        return exists(
            others, lambda other: box.intersection(Box.of(other)) >= box.area * min_ioa
        )

    return F.filter(boxes, lambda box: is_covered(Box.of(box)))


def sample_proposals(
    photos: DataFrame,
    num_samples: int = 512,
    positive_fraction: float = 0.25,
    threshold: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample proposals from each photo's candidates and objects: positives up to `positive_fraction`, then negatives.

    A proposal is `positive` if its IoU with the best ground-truth box exceeds `threshold`, and takes that box's label.
    Proposals below the threshold get label 0.
    """

    def build_proposals(origin: str, boxes_col: str) -> Column:
        def build_proposal(box: Column) -> Column:
            def score_match(truth: Column) -> Column:
                iou = Box.of(box).iou(Box.of(truth))
                return struct(
                    iou.alias("iou"),
                    (-truth["no"]).alias("earlier"),
                    truth["label"].alias("label"),
                )

            return struct(
                random_bits(seed, origin, "image_id", box["no"]).alias("draw"),
                lit(origin).alias("origin"),
                box["no"].alias("box_no"),
                array_max(F.transform("truths", score_match)).alias("best"),
            )

        return F.transform(boxes_col, build_proposal)

    shuffled = sort_array(
        concat(
            build_proposals("candidate", "detections"),
            build_proposals("object", "truths"),
        )
    )
    rows = select_truths_and_detections(photos, crowds=False).select(
        "image_id", evaluate_once(shuffled).alias("proposals")
    )
    positives = f"slice(filter(proposals, p -> p.best.iou > {threshold}), 1, {int(num_samples * positive_fraction)})"
    negatives = f"filter(proposals, p -> nvl(p.best.iou, 0) < {threshold})"
    return rows.selectExpr(
        "image_id", f"inline(slice(concat({positives}, {negatives}), 1, {num_samples}))"
    ).selectExpr(
        "image_id",
        "origin",
        "box_no",
        f"nvl(best.iou > {threshold}, false) AS positive",
        f"if(best.iou > {threshold}, best.label, 0) AS label",
        "nvl(best.iou, 0) AS iou",
    )


def annotation_rows(photos: DataFrame) -> DataFrame:
    """Return one row per box with no null fields, as `x`, `y`, `w`, `h` in pixels.

    Ids start at 1 within each `kind` (truth or detection). They come from running totals of the per-photo box counts,
    so only photos are sorted, not boxes.
    """
    box_lists = photos.select(
        "image_id",
        ground_truth_boxes(proper=False).alias("truth"),
        detected_boxes(proper=False).alias("detection"),
    )
    extra_fields = {
        "truth": "double(b.area) AS area, b.is_crowd AS is_crowd, double(NULL) AS score",
        "detection": "double(NULL) AS area, boolean(NULL) AS is_crowd, double(b.score) AS score",
    }
    with_offsets = running_totals(
        box_lists, ["image_id"], {kind: size(kind) for kind in extra_fields}
    )
    annotations = (
        f"""transform({kind}, (b, at) -> (
            '{kind}' AS kind, {kind}_before + at + 1 AS annotation_id, image_id AS image_id, b.label AS category_id,
            b.xmin AS x, b.ymin AS y, b.xmax - b.xmin AS w, b.ymax - b.ymin AS h, {fields}))"""
        for kind, fields in extra_fields.items()
    )
    return with_offsets.selectExpr(f"inline(concat({', '.join(annotations)}))")
