"""Arrays of keypoints (`y`, `x`) in normalized image coordinates. Missing keypoints have null coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, get, struct, transform, when

from prepmill.functions.arrays import let
from prepmill.functions.boxes import Number


def _point(y: Column, x: Column) -> Column:
    return struct(y.alias("y"), x.alias("x"))


def flip_keypoints_horizontally(points: Column, flip_map: Sequence[int]) -> Column:
    """Flip keypoints horizontally. Output point i is input point `flip_map[i]`, so left/right labels stay correct."""
    return let(
        points,
        lambda pts: array(
            *(_point(get(pts, i)["y"], 1 - get(pts, i)["x"]) for i in flip_map)
        ),
    )


def normalize_keypoints_to_window(points: Column, window: Sequence[Number]) -> Column:
    """Normalize keypoints to an inclusive window (top, left, bottom, right). Points outside get null coordinates."""
    top, left, bottom, right = window

    def normalize_point(point: Column) -> Column:
        y, x = point["y"], point["x"]
        in_window = y.between(top, bottom) & x.between(left, right)
        return _point(
            when(in_window, (y - top) / (bottom - top)),
            when(in_window, (x - left) / (right - left)),
        )

    return transform(points, normalize_point)
