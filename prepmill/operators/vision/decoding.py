"""Decode a detector's raw per-anchor logits and offsets into final detections in photo pixel coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    explode,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from prepmill.functions.boxes import CORNERS, MAX_LOG_SCALE, Box
from prepmill.operators.vision.anchors import AnchorGrid
from prepmill.operators.vision.suppression import NonMaxSuppression

BACKGROUND = 0

_OFFSETS = ("ty", "tx", "th", "tw")


def decode_detections(
    outputs: DataFrame,
    image_sizes: DataFrame,
    grid: AnchorGrid = AnchorGrid(),
    nms: NonMaxSuppression = NonMaxSuppression(max_iou=0.5, digits=9),
    inclusive: bool = True,
) -> DataFrame:
    """Score, decode and clip boxes, apply non-maximum suppression, and rescale to the original image size.

    `outputs` has `image_id`, `anchor_no`, the offsets `ty`, `tx`, `th`, `tw` and `logits`, a map keyed by label.
    `image_sizes` has `image_id`, `height` and `width`. Background and low-scoring predictions are filtered out before
    any box is decoded or shuffled. `inclusive` must match how the offsets were encoded; see `Box.offsets_from`.

    The result has `image_id`, `rank`, `anchor_no`, `label`, `score` and the box corners.
    """
    scored = outputs.select(
        "image_id", "anchor_no", *_OFFSETS, explode("logits").alias("label", "logit")
    )
    scored = scored.withColumn("score", 1 / (1 + exp(-col("logit"))))
    candidates = scored.where(
        (col("label") != BACKGROUND) & (col("score") > nms.min_score)
    )
    offsets = [col(name) for name in _OFFSETS]
    max_coord = grid.image_size - 1
    decoded = (
        Box.of()
        .moved_by(offsets, inclusive, max_log_growth=MAX_LOG_SCALE)
        .clipped((0, 0, max_coord, max_coord))
    )
    boxes = candidates.withColumns(grid.box().by_name()).withColumns(decoded.by_name())

    box_struct = struct(
        (-col("score")).alias("order"), "anchor_no", "label", "score", *CORNERS
    )
    photos = boxes.groupBy("image_id").agg(
        sort_array(collect_list(box_struct)).alias("boxes")
    )
    photos = photos.join(image_sizes.select("image_id", "height", "width"), "image_id")
    selected = transform(nms.positions(col("boxes")), lambda i: col("boxes")[i])
    ranked = photos.select(
        "image_id", "height", "width", posexplode(selected).alias("at", "box")
    )
    rescaled = Box.of(col("box")).scaled(
        *(try_divide(dim, grid.scaled_side(dim)) for dim in ("height", "width"))
    )
    detection_cols = ("box.anchor_no", "box.label", "box.score")
    return ranked.select(
        "image_id", (col("at") + 1).alias("rank"), *detection_cols, *rescaled.columns()
    )
