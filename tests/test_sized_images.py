"""Tests for variable-size images, keypoints and detection decoding, using cases small enough to verify by hand."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from prepmill.functions.keypoints import (
    normalize_keypoints_to_window,
    flip_keypoints_horizontally,
)
from prepmill.operators.vision.anchors import anchor_targets, match_anchors
from prepmill.operators.vision.decoding import decode_detections
from prepmill.operators.vision.sized_images import BoxAwareCrop, DetectorInputs
from prepmill.sources.tables import local_table
from tests.support import assert_count_near_mean, assert_same_rows, records

SCHEMA = """image_id bigint, height int, width int, pixels binary,
    objects array<struct<label int, is_crowd boolean, area float, ymin float, xmin float, ymax float, xmax float>>"""


def make_image_with_white_box(image_id: int, height: int, width: int) -> tuple:
    """Return a black single-channel image row with one white object spanning 25% to 50% of each axis."""
    image = np.zeros((height, width), np.uint8)
    image[height // 4 : height // 2, width // 4 : width // 2] = 255
    return (
        image_id,
        height,
        width,
        image.tobytes(),
        [(3, False, 1.0, 0.25, 0.25, 0.5, 0.5)],
    )


def test_boxes_stay_aligned_with_pixels_after_zoom_crop_and_padding(spark):
    images_df = local_table(
        spark,
        [make_image_with_white_box(n, 40 + 8 * (n % 5), 64) for n in range(40)],
        SCHEMA,
    )
    rows = records(
        DetectorInputs(
            50, stride=16, zoom=(0.7, 1.3), means=(0,), deviations=(1,)
        ).build(images_df)
    )
    assert (
        {row.flipped for row in rows}
        == {row.offset_x > 0 for row in rows}
        == {False, True}
    )
    for row in rows:
        object_coords = np.argwhere(np.reshape(row.image, (64, 64)) > 0.5)
        assert row.boxes == [
            pytest.approx([*object_coords.min(0), *object_coords.max(0) + 1], abs=0.51)
        ]
        assert row.boxes[0][0] == pytest.approx(
            row.height / 4 * row.scale_y - row.offset_y
        )


def test_crops_meet_minimum_object_coverage(spark):
    images_df = local_table(
        spark,
        [
            *(make_image_with_white_box(n, 40, 60) for n in range(200)),
            make_image_with_white_box(200, 1, 400),
        ],
        SCHEMA,
    )
    *rows, thin_image = sorted(
        records(BoxAwareCrop(8, (0,), min_cover=0.5).build(images_df)),
        key=lambda row: row.image_id,
    )
    assert (
        thin_image.offset_y,
        thin_image.offset_x,
        thin_image.crop_height,
        thin_image.crop_width,
    ) == (0, 0, 1, 400)
    assert_count_near_mean(sum(row.flipped for row in rows), 100, 50)
    assert len({(row.offset_y, row.offset_x, row.crop_height) for row in rows}) > 150
    object_mask = (
        np.frombuffer(make_image_with_white_box(0, 40, 60)[3], np.uint8).reshape(40, 60)
        > 0
    )
    for row in rows:
        window = object_mask[row.offset_y :, row.offset_x :][
            : row.crop_height, : row.crop_width
        ]
        assert window.shape == (row.crop_height, row.crop_width)
        assert window.sum() >= 75 and window.size >= 120


def test_keypoints_are_flipped_and_null_outside_window(spark):
    points = [(0.5, 0.25), (0.75, 0.5), (0.5, 0.875), (None, None)]
    df = local_table(spark, [(points,)], "points array<struct<y double, x double>>")
    transformed = normalize_keypoints_to_window(
        flip_keypoints_horizontally(col("points"), [1, 0, 2, 3]), (0.25, 0.5, 0.75, 1.0)
    )
    assert list(map(tuple, df.select(transformed).first()[0])) == [
        (1, 0),
        (0.5, 0.5),
        (None, None),
        (None, None),
    ]


def test_anchor_targets_decode_to_ground_truth_boxes(spark):
    objects = [
        (1, False, 1.0, 0.125, 0.25, 0.5, 0.5),
        (2, False, 1.0, 0.5, 0.5, 0.75, 0.875),
    ]
    photos_df = local_table(spark, [(7, 480, 1280, None, objects)], SCHEMA)
    outputs_df = anchor_targets(match_anchors(photos_df)).withColumn(
        "logits", expr("map(0, 9, label, label, 5, -9)")
    )
    detections_df = decode_detections(outputs_df, photos_df, inclusive=False).drop(
        "anchor_no", "score"
    )
    assert_same_rows(
        detections_df,
        [(7, 1, 2, 240.0, 640.0, 360.0, 1120.0), (7, 2, 1, 60.0, 320.0, 240.0, 640.0)],
    )


@pytest.mark.parametrize(
    "operator",
    [BoxAwareCrop(4, [0.0]), DetectorInputs(4, means=(0.0,), deviations=(1.0,))],
)
def test_operators_decode_compressed_images(spark, operator):
    rows = [
        make_image_with_white_box(image_id, 1200 + image_id, 1600)
        for image_id in range(5)
    ]
    compressed = [(*row[:3], zlib.compress(row[3]), row[4]) for row in rows]
    result = operator.build(
        local_table(spark, compressed, SCHEMA),
        lambda data, height, width: zlib.decompress(data),
    )
    assert_same_rows(
        result, operator.build(local_table(spark, rows, SCHEMA).coalesce(1))
    )
