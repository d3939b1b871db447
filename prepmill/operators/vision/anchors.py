"""Build object detection training targets by matching multi-scale anchors to ground-truth boxes."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    inline,
    sort_array,
    struct,
    transform,
)

from prepmill.functions.boxes import Box
from prepmill.functions.buckets import bucketize
from prepmill.functions.columns import literal, evaluate_once
from prepmill.functions.draws import random_bits
from prepmill.kernels.boxes import FlatBoxes, areas, group_by_photo
from prepmill.kernels.lists import (
    local_indices,
    apply_in_chunks,
    run_start_mask,
    nth_unused_integers,
    split_lists,
)
from prepmill.kernels.streams import sample_indices
from prepmill.operators.vision.annotations import ground_truth_boxes

_DIGITS = 9
_PHOTOS_PER_BATCH = 256


def _overlap_length(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray, side: float
) -> np.ndarray:
    """Return the overlap along one axis between each box and the anchor at each centre."""
    return np.maximum(
        np.minimum(high[:, None], centres + side / 2)
        - np.maximum(low[:, None], centres - side / 2),
        0,
    )


class _Overlaps(NamedTuple):
    """Overlap lengths of boxes with the anchor rows (`down`) and columns (`across`) for one level and shape.

    The intersection area is the product of the two, so a box's candidate anchors form a small rectangle. Only that
    rectangle is scanned, not the whole grid.
    """

    first_anchor: int
    both_areas: np.ndarray
    down: np.ndarray
    across: np.ndarray

    def best_iou(self) -> np.ndarray:
        intersection = self.down.max(axis=1) * self.across.max(axis=1)
        return intersection / (self.both_areas - intersection)

    def reaching(
        self, min_iou: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (box, cell, iou) arrays for each box's rectangle of cells that could reach its `min_iou`."""
        min_intersection = (min_iou * self.both_areas / (1 + min_iou))[:, None]
        rows = self.down * self.across.max(axis=1, keepdims=True) >= min_intersection
        columns = self.across * self.down.max(axis=1, keepdims=True) >= min_intersection
        counts = rows.sum(axis=1) * columns.sum(axis=1)
        box = np.repeat(np.arange(len(counts)), counts)
        row, column = np.divmod(local_indices(counts), columns.sum(axis=1)[box])
        row += rows.argmax(axis=1)[box]
        column += columns.argmax(axis=1)[box]
        intersection = self.down[box, row] * self.across[box, column]
        return (
            box,
            row * columns.shape[1] + column,
            intersection / (self.both_areas[box] - intersection),
        )


@dataclass(frozen=True)
class AnchorGrid:
    """Anchors over a square image, indexed by level, row, column, scale and aspect ratio (varying fastest).

    Each level has a stride of 2^level pixels and a base anchor size of `cells_per_side` strides.
    """

    image_size: int = 640
    levels: tuple[int, ...] = (3, 4, 5, 6, 7)
    scales: int = 3
    ratios: tuple[float, ...] = (1.0, 2.0, 0.5)
    cells_per_side: float = 4.0

    @property
    def _shapes(self) -> list[tuple[float, float]]:
        """The height and width, in cells, of each anchor at a grid location."""
        sides = (
            self.cells_per_side * 2 ** (scale / self.scales)
            for scale in range(self.scales)
        )
        return [
            (side / math.sqrt(ratio), side * math.sqrt(ratio))
            for side, ratio in product(sides, self.ratios)
        ]

    @property
    def _rows(self) -> list[int]:
        return [math.ceil(self.image_size / 2**level - 0.5) for level in self.levels]

    @property
    def _starts(self) -> list[int]:
        return [0, *accumulate(rows * rows * len(self._shapes) for rows in self._rows)]

    @property
    def size(self) -> int:
        return self._starts[-1]

    def box(self, anchor_col: str = "anchor_no") -> Box:
        """Return the anchor box for the index in `anchor_col`."""
        level = bucketize(anchor_col, self._starts[1:-1])
        strides = [2**power for power in self.levels]
        start, rows, stride = (
            expr(literal(values))[level]
            for values in (self._starts, self._rows, strides)
        )
        cell = floor((col(anchor_col) - start) / len(self._shapes))
        shape = expr(literal(self._shapes))[col(anchor_col) % len(self._shapes)]
        return Box.around(
            floor(cell / rows) + 0.5, cell % rows + 0.5, shape[0], shape[1]
        ).scaled(stride, stride)

    def scaled_side(self, side: str) -> Column:
        """Return a photo's `height` or `width` after resizing its longer side to `image_size`."""
        return expr(f"rint({side} * {self.image_size}L / greatest(height, width))")

    def fit_into_image(self, box: Box) -> Box:
        """Convert a normalized box to pixel coordinates in the resized photo, clipped to the grid."""
        height = self.scaled_side("height")
        width = self.scaled_side("width")
        return box.scaled(height, width).clipped(
            (0, 0, self.image_size - 1, self.image_size - 1)
        )

    def _overlaps(self, corners: np.ndarray) -> Iterator[_Overlaps]:
        for level, rows, start in zip(self.levels, self._rows, self._starts):
            stride = 2**level
            centres = (np.arange(rows) + 0.5) * stride
            for shape_index, (height, width) in enumerate(self._shapes):
                y_overlap = _overlap_length(
                    corners[:, 0], corners[:, 2], centres, height * stride
                )
                x_overlap = _overlap_length(
                    corners[:, 1], corners[:, 3], centres, width * stride
                )
                yield _Overlaps(
                    start + shape_index,
                    areas(corners) + height * width * stride**2,
                    y_overlap,
                    x_overlap,
                )

    def close_pairs(
        self, corners: np.ndarray, min_iou: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (box, anchor, iou) arrays that include all pairs reaching `min_iou` and each box's best anchors."""
        overlaps = list(self._overlaps(corners))
        best_iou = np.max([overlap.best_iou() for overlap in overlaps], axis=0)
        # Subtract a tolerance to include IoUs that are equal when rounded to nine decimal places.
        thresholds = np.minimum(best_iou, min_iou) - 2 * 10.0**-_DIGITS
        pairs = []
        for overlap in overlaps:
            box, cell, iou = overlap.reaching(thresholds)
            pairs.append(
                (
                    box,
                    overlap.first_anchor + cell * len(self._shapes),
                    np.round(iou, _DIGITS),
                )
            )
        return tuple(map(np.concatenate, zip(*pairs)))


def match_anchors(
    photos: DataFrame,
    grid: AnchorGrid = AnchorGrid(),
    match_iou: float = 0.5,
    background_iou: float = 0.5,
) -> DataFrame:
    """Return each photo's resized non-crowd `boxes` and non-background `anchors`.

    An anchor is `matched` to its best box (index `at` in `boxes`) if their IoU reaches `match_iou`. Anchors between
    `background_iou` and `match_iou` are listed as unmatched, to be ignored in training. Each box is also force-matched
    to its best anchor. IoUs are compared at nine decimal places, with ties broken by lowest index.
    """

    def match_chunk(box_lists: pa.Array) -> pa.Array:
        flat = FlatBoxes.of(box_lists)
        box, anchor, iou = grid.close_pairs(flat.corners, background_iou)
        by_box = np.lexsort((anchor, -iou, box))
        priority = iou.copy()
        # Force-match each box to its best anchor, overriding any IoU-based match.
        priority[by_box[run_start_mask(box[by_box])]] = np.inf
        photo_anchor = flat.photo[box] * grid.size + anchor
        by_anchor = np.lexsort((box, -priority, photo_anchor))
        selected = by_anchor[
            run_start_mask(photo_anchor[by_anchor])
            & (priority[by_anchor] >= background_iou)
        ]
        photo = flat.photo[box[selected]]
        columns = {
            "anchor_no": anchor[selected].astype(np.int32),
            "at": (box[selected] - np.searchsorted(flat.photo, photo)).astype(np.int32),
            "matched": priority[selected] >= match_iou,
        }
        return group_by_photo(
            pa.record_batch(columns).to_struct_array(), photo, len(box_lists)
        )

    @arrow_udf("array<struct<anchor_no int, at int, matched boolean>>")
    def match_batch(box_lists: pa.Array) -> pa.Array:
        return apply_in_chunks(match_chunk, _PHOTOS_PER_BATCH, box_lists)

    resized = photos.select(
        "image_id",
        evaluate_once(ground_truth_boxes(grid.fit_into_image, crowds=False)).alias(
            "boxes"
        ),
    )
    return resized.withColumn("anchors", match_batch("boxes"))


def anchor_targets(matches: DataFrame, grid: AnchorGrid = AnchorGrid()) -> DataFrame:
    """Return one row per matched anchor with its object, label and regression targets `ty`, `tx`, `th`, `tw`."""
    matched = matches.select("image_id", "boxes", inline("anchors")).where("matched")
    rows = matched.withColumns({"box": expr("boxes[at]"), **grid.box().by_name()})
    offsets = Box.of(col("box")).offsets_from(Box.of())
    return rows.select(
        "image_id", "anchor_no", col("box.no").alias("object_no"), "box.label", *offsets
    )


def boxes_from_offsets(
    targets: DataFrame, grid: AnchorGrid = AnchorGrid()
) -> DataFrame:
    """Decode `anchor_no` and the regression offsets into box corner columns. Inverse of `anchor_targets`."""
    offsets = [col(name) for name in ("ty", "tx", "th", "tw")]
    return targets.withColumns(grid.box().by_name()).withColumns(
        Box.of().moved_by(offsets).by_name()
    )


def matched_counts(matches: DataFrame) -> DataFrame:
    """Count the matched anchors per photo, for normalizing the detection loss."""
    return matches.selectExpr(
        "image_id", "size(array_remove(anchors.matched, false)) AS n_matched"
    )


def sample_anchors(
    matches: DataFrame,
    grid: AnchorGrid = AnchorGrid(),
    num_samples: int = 256,
    positive_fraction: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `num_samples` anchors per photo for a region proposal network.

    Matched anchors make up at most `positive_fraction` of `num_samples`; background anchors fill the rest.
    """

    @arrow_udf("array<int>")
    def sample_negatives(excluded_anchors: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = zip(split_lists(excluded_anchors), seeds.to_pylist())
        samples = (
            nth_unused_integers(
                used, sample_indices(bits, grid.size - len(used), num_samples, True)
            )
            for used, bits in rows
        )
        return pa.array(
            [anchors.astype(np.int32) for anchors in samples], pa.list_(pa.int32())
        )

    def shuffle_key(anchor: Column) -> Column:
        return struct(
            random_bits(seed, "positive anchors", "image_id", anchor).alias("draw"),
            anchor.alias("no"),
        )

    shuffled = sort_array(
        transform(expr("filter(anchors, a -> a.matched).anchor_no"), shuffle_key)
    )["no"]
    rows = matches.select(
        "image_id",
        F.slice(shuffled, 1, int(num_samples * positive_fraction)).alias("positives"),
        sample_negatives(
            "anchors.anchor_no", random_bits(seed, "background anchors", "image_id")
        ).alias("negatives"),
    )
    sample_expr = f"posexplode(slice(concat(positives, negatives), 1, {num_samples})) AS (at, anchor_no)"
    return rows.selectExpr("*", sample_expr).selectExpr(
        "image_id", "anchor_no", "at < size(positives) AS positive"
    )
