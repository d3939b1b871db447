"""Post-process a detector's raw boxes with non-maximum suppression (NMS) and box voting."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from prepmill.functions.boxes import CORNERS, Box
from prepmill.functions.columns import evaluate_once
from prepmill.kernels.boxes import FlatBoxes, areas, intersection_areas, group_by_photo
from prepmill.kernels.lists import rank_in_run, run_start_mask
from prepmill.operators.vision.annotations import detected_boxes


@dataclass(frozen=True)
class NonMaxSuppression:
    """Greedy NMS: drop boxes whose IoU with a higher-scoring selected box is at least `max_iou`.

    Each photo's boxes are grouped by the field `within`, such as a label or pyramid level, or form one group if it is
    None. Only a group's top `max_candidates` boxes above `min_score` are considered, and each photo keeps its top
    `max_detections` results. Both limits can be infinite. If `digits` is set, IoUs are rounded before comparison.
    A box with a non-positive height or width overlaps nothing.
    """

    max_iou: float = 0.3
    min_score: float = 0.05
    max_candidates: float = 5000
    max_detections: float = 100
    within: str | None = "label"
    digits: int | None = None

    def _survivors(self, boxes: FlatBoxes) -> np.ndarray:
        """Return the indices of the boxes selected by NMS.

        Vectorized across the batch: each iteration selects every group's top box and suppresses those overlapping it.
        """
        score = boxes.field("score").astype(float)
        box_areas = areas(boxes.corners)
        group = boxes.field(self.within) if self.within else boxes.photo
        order = np.lexsort((-score, group, boxes.photo))
        order = order[score[order] > self.min_score]
        order, keep = order[
            rank_in_run(run_start_mask(boxes.photo[order], group[order]))
            < self.max_candidates
        ], [order[:0]]
        while len(order) and len(keep) <= self.max_detections:
            is_top = run_start_mask(boxes.photo[order], group[order])
            keep.append(order[is_top])
            top_idx = keep[-1][np.cumsum(is_top) - 1]
            intersection = intersection_areas(
                boxes.corners[order], boxes.corners[top_idx]
            )
            iou = intersection / np.where(
                intersection > 0,
                box_areas[order] + box_areas[top_idx] - intersection,
                1,
            )
            order = order[
                ~is_top
                & (
                    (iou if self.digits is None else iou.round(self.digits))
                    < self.max_iou
                )
            ]
        selected = np.concatenate(keep)
        selected = selected[
            np.lexsort((selected, -score[selected], boxes.photo[selected]))
        ]
        return selected[
            rank_in_run(run_start_mask(boxes.photo[selected])) < self.max_detections
        ]

    def positions(self, boxes: Column) -> Column:
        """Return the array indices of the selected boxes by descending score, with ties broken by lowest index."""

        @arrow_udf("array<int>")
        def suppress(box_lists: pa.Array) -> pa.Array:
            flat = FlatBoxes.of(box_lists)
            selected = self._survivors(flat)
            return group_by_photo(
                rank_in_run(run_start_mask(flat.photo))[selected].astype(np.int32),
                flat.photo[selected],
                len(box_lists),
            )

        return suppress(boxes)


def _apply_nms(photos: DataFrame, nms: NonMaxSuppression) -> DataFrame:
    candidates = photos.select(
        "image_id", evaluate_once(detected_boxes()).alias("boxes")
    )
    ranked = candidates.select(
        "*", posexplode(nms.positions(col("boxes"))).alias("rank", "at")
    )
    return ranked.selectExpr(
        "image_id", "boxes", "rank + 1 AS rank", "boxes[at] AS box"
    )


def final_detections(
    photos: DataFrame, nms: NonMaxSuppression = NonMaxSuppression()
) -> DataFrame:
    """Return one row per detection selected by NMS, with its 1-based `rank` within the photo."""
    corners = (f"box.{name}" for name in CORNERS)
    return _apply_nms(photos, nms).selectExpr(
        "image_id",
        "rank",
        "box.no AS candidate_no",
        "box.label",
        "double(box.score) AS score",
        *corners,
    )


def voted_detections(
    photos: DataFrame,
    nms: NonMaxSuppression = NonMaxSuppression(),
    min_iou: float = 0.5,
) -> DataFrame:
    """Replace each box selected by NMS with the score-weighted mean of same-label candidates with IoU > `min_iou`."""
    selected_box = col("box")
    voters = F.filter(
        "boxes",
        lambda box: (box["label"] == selected_box["label"])
        & (Box.of(box).iou(Box.of(selected_box)) > min_iou),
    )

    def sum_sql(expr: str) -> str:
        return f"aggregate(voters, 0D, (sum, v) -> sum + {expr})"

    return (
        _apply_nms(photos, nms)
        .select("image_id", "box", evaluate_once(voters).alias("voters"))
        .selectExpr(
            "image_id",
            "box.no AS candidate_no",
            "box.label",
            "size(voters) AS n_voters",
            f"{sum_sql('v.score')} / size(voters) AS score",
            *(
                f"{sum_sql(f'v.score * v.{name}')} / {sum_sql('v.score')} AS {name}"
                for name in CORNERS
            ),
        )
    )
