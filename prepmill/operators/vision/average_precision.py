"""The twelve standard average precision (AP) and average recall (AR) metrics for object detection.

A *setting* combines one of four area ranges with one of ten IoU thresholds. Detections are matched within each photo
for all forty settings at once, and the results are packed into two bitmasks. Each label's ranking is then split into
chunks to handle skew, so even a label with a third of all boxes has its precision curve computed in parallel.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, size

from prepmill.functions.columns import literal
from prepmill.kernels.boxes import FlatBoxes, areas, intersection_areas
from prepmill.kernels.lists import (
    local_indices,
    split_batches_by_rows,
    numbers,
    rank_in_run,
    run_start_mask,
    to_lists,
)
from prepmill.operators.lookups import join_lookup
from prepmill.operators.ordering import number_rows, running_totals
from prepmill.operators.vision.annotations import (
    select_truths_and_detections,
    ground_truth_boxes,
)
from prepmill.session import run_concurrently
from prepmill.workspace import materialize

# Standard IoU thresholds, inclusive area ranges and detection limits per photo and label.
THRESHOLDS = [percent / 100 for percent in range(50, 100, 5)]
AREA_RANGES = {
    "all": (-math.inf, math.inf),
    "small": (0.0, 1024.0),
    "medium": (1024.0, 9216.0),
    "large": (9216.0, math.inf),
}
MAX_DETECTIONS = (1, 10, 100)

_SETTINGS = len(AREA_RANGES) * len(THRESHOLDS)
_EACH_SETTING = f"explode(sequence(0L, {_SETTINGS - 1})) AS setting"
_CHUNK_ROWS = 8192


def _area_range_mask(box_areas: np.ndarray) -> np.ndarray:
    """Return a (box, setting) mask of whether each box area falls within the setting's area range."""
    low, high = np.repeat(list(AREA_RANGES.values()), len(THRESHOLDS), axis=0).T
    return (box_areas[:, None] >= low) & (box_areas[:, None] <= high)


def _photo_label_key(boxes: FlatBoxes) -> np.ndarray:
    return (boxes.photo << 32) + boxes.field("label")


def _top_detections(detections: FlatBoxes) -> tuple[FlatBoxes, np.ndarray]:
    """Return the top-scoring detections per photo and label, sorted by those keys, and their 0-based ranks."""
    group_keys = _photo_label_key(detections)
    order = np.lexsort((-detections.field("score"), group_keys))
    rank = rank_in_run(run_start_mask(group_keys[order]))
    within_limit = rank < MAX_DETECTIONS[-1]
    return detections.take(order[within_limit]), rank[within_limit]


def _candidate_pairs(
    detections: FlatBoxes, gt_boxes: FlatBoxes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the detection indices, ground-truth indices and IoUs of candidate matches.

    A candidate pair has the same photo and label and meets the lowest IoU threshold. For crowd annotations, the
    intersection is divided by the detection's area instead of the union.
    """
    gt_order = np.argsort(_photo_label_key(gt_boxes), kind="stable")
    gt_keys = _photo_label_key(gt_boxes)[gt_order]
    starts = np.searchsorted(gt_keys, _photo_label_key(detections))
    counts = np.searchsorted(gt_keys, _photo_label_key(detections), "right") - starts
    det_idx = np.repeat(np.arange(len(counts)), counts)
    gt_idx = gt_order[starts[det_idx] + local_indices(counts)]

    det = detections.corners[det_idx]
    gt = gt_boxes.corners[gt_idx]
    intersection = intersection_areas(det, gt)
    iou = intersection / np.where(
        gt_boxes.field("is_crowd")[gt_idx],
        areas(det),
        areas(det) + areas(gt) - intersection,
    )
    is_candidate = iou >= THRESHOLDS[0]
    return det_idx[is_candidate], gt_idx[is_candidate], iou[is_candidate]


def _match_detections(
    detections: FlatBoxes, rank: np.ndarray, gt_boxes: FlatBoxes
) -> tuple[np.ndarray, np.ndarray]:
    """Return (detection, setting) masks of the hits (true positives) and the counted (non-ignored) detections.

    Detections are greedily matched to their best available ground-truth box in rank order. Detections of equal rank
    belong to different photos or labels and cannot conflict, so each iteration handles one rank for the whole batch.
    """
    is_crowd = gt_boxes.field("is_crowd")
    gt_counted = _area_range_mask(gt_boxes.field("area")) & ~is_crowd[:, None]
    available = np.ones_like(gt_counted)
    counted = _area_range_mask(areas(detections.corners))
    hits = np.zeros_like(counted)

    det_idx, gt_idx, iou = _candidate_pairs(detections, gt_boxes)
    pair_order = np.lexsort((gt_idx, iou, det_idx, rank[det_idx]))
    for pairs in np.split(
        pair_order, np.flatnonzero(run_start_mask(rank[det_idx[pair_order]]))
    )[1:]:
        eligible = available[gt_idx[pairs]] & (
            iou[pairs, None] >= np.tile(THRESHOLDS, len(AREA_RANGES))
        )
        # Prefer counted boxes over ignored ones, then higher IoU (each detection's pairs are sorted by ascending IoU).
        priority = (
            gt_counted[gt_idx[pairs]] * len(pairs) + np.arange(len(pairs))[:, None]
        )
        best = np.maximum.reduceat(
            np.where(eligible, priority, -1),
            np.flatnonzero(run_start_mask(det_idx[pairs])),
        )
        row, setting = np.nonzero(best >= 0)
        matched = pairs[best[row, setting] % len(pairs)]
        hits[det_idx[matched], setting] = counted[det_idx[matched], setting] = (
            gt_counted[gt_idx[matched], setting]
        )
        available[gt_idx[matched], setting] = is_crowd[gt_idx[matched]]
    return hits, counted


def _evaluate_detections(photos: DataFrame) -> DataFrame:
    """Return one row per detection with its `rank` per photo and label, and per-setting `hits` and `counted` bits."""

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 1 << np.arange(_SETTINGS)
        for batch in split_batches_by_rows(batches, 2048):
            detections, rank = _top_detections(FlatBoxes.of(batch["detections"]))
            hits, counted = _match_detections(
                detections, rank, FlatBoxes.of(batch["truths"])
            )
            det_cols = {
                name: detections.field(name) for name in ("label", "score", "no")
            }
            match_cols = {"rank": rank, "hits": hits @ bits, "counted": counted @ bits}
            yield pa.record_batch(
                {
                    "image_id": batch["image_id"].take(detections.photo),
                    **det_cols,
                    **match_cols,
                }
            )

    schema = "image_id bigint, label int, score float, no int, rank bigint, hits bigint, counted bigint"
    return select_truths_and_detections(photos).mapInArrow(evaluate_batches, schema)


def _object_counts(photos: DataFrame) -> DataFrame:
    """Count the non-ignored ground-truth objects per label and setting, omitting zero counts."""
    ranges_sql = (
        f"posexplode({literal(list(AREA_RANGES.values()))}) AS (range_no, bounds)"
    )
    objects = photos.select(inline(ground_truth_boxes(crowds=False))).selectExpr(
        "label", "area", ranges_sql
    )
    counts = (
        objects.where("area BETWEEN bounds[0] AND bounds[1]")
        .groupBy("label", "range_no")
        .count()
    )
    settings_sql = f"sequence(range_no * {len(THRESHOLDS)}L, (range_no + 1) * {len(THRESHOLDS)}L - 1)"
    return counts.selectExpr(
        "label", f"explode({settings_sql}) AS setting", "count AS n_objects"
    )


def _hit_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the positions of the hits for each chunk and setting.

    `n` is the number of counted detections, and `places` holds the 1-based positions of the hits among them.
    """
    settings = np.arange(_SETTINGS)
    for chunk in split_batches_by_rows(batches, 1):
        hits, counted = (
            numbers(chunk[name].flatten()) >> settings[:, None] & 1
            for name in ("hits", "counted")
        )
        positions = to_lists(np.cumsum(counted, axis=1)[hits == 1], hits.sum(axis=1))
        key_cols = {
            name: pa.repeat(chunk[name][0], _SETTINGS) for name in ("label", "chunk")
        }
        yield pa.record_batch(
            {
                **key_cols,
                "setting": settings,
                "n": counted.sum(axis=1),
                "places": positions,
            }
        )


def _average_precisions(matches: DataFrame, gt_counts: DataFrame) -> DataFrame:
    """Compute the 101-point interpolated average precision per label and setting."""
    ranking = number_rows(matches, ["label", desc("score"), "image_id", "no"]).rows
    chunks = (
        ranking.groupBy("label", F.expr(f"position div {_CHUNK_ROWS} AS chunk"))
        .agg(F.expr("sort_array(collect_list((position, hits, counted))) AS rows"))
        .select("label", "chunk", "rows.hits", "rows.counted")
        .mapInArrow(
            _hit_positions,
            "label int, chunk bigint, setting bigint, n bigint, places array<bigint>",
        )
    )
    weights = {"n": col("n"), "hits": size("places")}
    chunks_with_totals = running_totals(
        materialize(chunks), ["chunk"], weights, ["label", "setting"]
    )
    curves = (
        join_lookup(chunks_with_totals, gt_counts, ["label", "setting"], "inner")
        .selectExpr("*", "posexplode(places) AS (at, place)")
        .groupBy(
            "label",
            "setting",
            F.expr("100 * (hits_before + at + 1) div n_objects AS level"),
        )
        .agg(F.expr("max((hits_before + at + 1) / (n_before + place)) AS precision"))
        .groupBy("label", "setting")
        .agg(F.expr("collect_list((level, precision)) AS steps"))
    )
    interpolated_precision_sql = (
        "nvl(array_max(filter(steps, step -> step.level >= recall).precision), 0)"
    )
    ap_sql = f"aggregate(sequence(0, 100), 0D, (sum, recall) -> sum + {interpolated_precision_sql}) / 101"
    return curves.selectExpr("label", "setting", f"{ap_sql} AS ap")


def _hit_counts(matches: DataFrame) -> DataFrame:
    """Count the hits among each photo's top 1, 10 and 100 detections, per label and setting."""
    hits = (
        matches.where("hits != 0")
        .selectExpr("*", _EACH_SETTING)
        .where("bit_get(hits, int(setting)) = 1")
    )
    return hits.groupBy("label", "setting").agg(
        *(F.expr(f"count_if(rank < {k}) AS top{k}") for k in MAX_DETECTIONS)
    )


def _mean_sql(expr: str, area: str = "all", threshold: float | None = None) -> str:
    """Build SQL that averages `expr` over the settings of one area range and, optionally, one IoU threshold."""
    offset = list(AREA_RANGES).index(area) * len(THRESHOLDS)
    settings = [
        offset + i
        for i, iou_threshold in enumerate(THRESHOLDS)
        if threshold in (None, iou_threshold)
    ]
    return f"nvl(avg(if(array_contains({literal(settings)}, setting), nvl({expr}, 0), NULL)), -1)"


def detection_summary(photos: DataFrame) -> DataFrame:
    """Return one (`metric`, `value`) row per metric, averaged over labels with ground truth, or -1 if there are none.

    Crowd annotations and objects outside the area range are ignored, as are the detections that match them.
    """
    matches, gt_counts = run_concurrently(
        photos.sparkSession,
        lambda: materialize(_evaluate_detections(photos)),
        lambda: materialize(_object_counts(photos)),
    )
    scores = gt_counts.join(_hit_counts(matches), ["label", "setting"], "left")
    scores = scores.join(
        _average_precisions(matches, gt_counts), ["label", "setting"], "left"
    )

    size_ranges = list(AREA_RANGES)[1:]
    metrics = {
        "ap": _mean_sql("ap"),
        "ap50": _mean_sql("ap", threshold=0.5),
        "ap75": _mean_sql("ap", threshold=0.75),
    }
    metrics |= {f"ap_{area}": _mean_sql("ap", area) for area in size_ranges}
    metrics |= {f"ar{k}": _mean_sql(f"top{k} / n_objects") for k in MAX_DETECTIONS}
    metrics |= {
        f"ar_{area}": _mean_sql(f"top{MAX_DETECTIONS[-1]} / n_objects", area)
        for area in size_ranges
    }
    entries = ", ".join(f"'{name}', {expr}" for name, expr in metrics.items())
    return scores.selectExpr(f"map({entries}) AS figures").selectExpr(
        "explode(figures) AS (metric, value)"
    )
