"""Axis-aligned bounding boxes stored as four columns, with geometry operations for object detection."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from prepmill.functions.draws import uniform

Number = Column | float

CORNERS = ("ymin", "xmin", "ymax", "xmax")
# Optional upper bound on the log size ratio of a decoded box to its anchor.
MAX_LOG_SCALE = math.log(1000 / 16)


class Box(NamedTuple):
    """A bounding box. To convert a point, such as a keypoint, between coordinate frames, use a zero-size box."""

    ymin: Column
    xmin: Column
    ymax: Column
    xmax: Column

    @classmethod
    def of(cls, struct: Column | None = None) -> "Box":
        """Build a box from a struct's coordinate fields, or from top-level columns if no struct is given."""
        return cls(*(col(name) if struct is None else struct[name] for name in CORNERS))

    @classmethod
    def around(cls, y: Column, x: Column, height: Column, width: Column) -> "Box":
        return cls(y - height / 2, x - width / 2, y + height / 2, x + width / 2)

    def by_name(self) -> dict[str, Column]:
        return dict(zip(CORNERS, self))

    def columns(self) -> list[Column]:
        return [coord.alias(name) for name, coord in self.by_name().items()]

    @property
    def height(self) -> Column:
        return self.ymax - self.ymin

    @property
    def width(self) -> Column:
        return self.xmax - self.xmin

    @property
    def area(self) -> Column:
        return self.height * self.width

    @property
    def centre(self) -> tuple[Column, Column]:
        return (self.ymin + self.ymax) / 2, (self.xmin + self.xmax) / 2

    def larger_than(self, size: Number) -> Column:
        return (self.height > size) & (self.width > size)

    def within(self, window: Sequence[Number]) -> Column:
        return (
            (self.ymin >= window[0])
            & (self.xmin >= window[1])
            & (self.ymax <= window[2])
            & (self.xmax <= window[3])
        )

    def overlaps(self, other: Sequence[Number]) -> Column:
        """Return whether two boxes of positive size have a nonzero intersection area."""
        return (
            (self.ymin < other[2])
            & (self.xmin < other[3])
            & (self.ymax > other[0])
            & (self.xmax > other[1])
        )

    def intersection(self, other: "Box") -> Column:
        height = least(self.ymax, other.ymax) - greatest(self.ymin, other.ymin)
        width = least(self.xmax, other.xmax) - greatest(self.xmin, other.xmin)
        return greatest(height, lit(0.0)) * greatest(width, lit(0.0))

    def iou(self, other: "Box") -> Column:
        """Compute the intersection over union (IoU)."""
        overlap = self.intersection(other)
        return when(
            self.overlaps(other), try_divide(overlap, self.area + other.area - overlap)
        ).otherwise(0.0)

    def corner_distance(self, other: "Box") -> Column:
        """Return the sum of squared differences over the four coordinates."""
        return sum(((a - b) ** 2 for a, b in zip(self, other)), lit(0.0))

    def scaled(self, y_factor: Number, x_factor: Number) -> "Box":
        """Scale the coordinates, e.g. by the image size to convert from normalized to pixels, or back by its inverse."""
        return Box(
            self.ymin * y_factor,
            self.xmin * x_factor,
            self.ymax * y_factor,
            self.xmax * x_factor,
        )

    def shifted(self, dy: Number, dx: Number) -> "Box":
        return Box(self.ymin + dy, self.xmin + dx, self.ymax + dy, self.xmax + dx)

    def clipped(self, window: Sequence[Number]) -> "Box":
        top, left, bottom, right = map(lit, window)
        bounds = ((top, bottom), (left, right)) * 2
        return Box(
            *(
                greatest(least(coord, high), low)
                for coord, (low, high) in zip(self, bounds)
            )
        )

    def relative_to(self, window: Sequence[Number]) -> "Box":
        """Normalize the coordinates to a window, with its top-left corner as the origin."""
        top, left, bottom, right = window
        return self.shifted(-top, -left).scaled(1 / (bottom - top), 1 / (right - left))

    def mirrored(self, frame_width: Number) -> "Box":
        return Box(
            self.ymin, frame_width - self.xmax, self.ymax, frame_width - self.xmin
        )

    def grown(self, factor: Number) -> "Box":
        """Scale the height and width by `factor`, keeping the centre fixed."""
        return Box.around(*self.centre, self.height * factor, self.width * factor)

    def _in_whole_pixels(self, offset: int) -> "Box":
        return (
            Box(self.ymin, self.xmin, self.ymax + offset, self.xmax + offset)
            if offset
            else self
        )

    def offsets_from(
        self,
        anchor: "Box",
        inclusive: bool = False,
        weights: Sequence[float] = (1, 1, 1, 1),
    ) -> list[Column]:
        """Encode the regression targets `ty`, `tx`, `th`, `tw`: centre offsets in anchor units and log size ratios.

        With `inclusive`, `ymax` and `xmax` are inclusive pixel coordinates, which adds one to the height and width.
        """
        box = self._in_whole_pixels(int(inclusive))
        anchor = anchor._in_whole_pixels(int(inclusive))
        (y, x), (anchor_y, anchor_x) = box.centre, anchor.centre
        deltas = [(y - anchor_y) / anchor.height, (x - anchor_x) / anchor.width]
        ratios = [log(box.height / anchor.height), log(box.width / anchor.width)]
        return [
            (value * w).alias(name)
            for value, w, name in zip(
                deltas + ratios, weights, ("ty", "tx", "th", "tw")
            )
        ]

    def moved_by(
        self,
        offsets: Sequence[Column],
        inclusive: bool = False,
        weights: Sequence[float] = (1, 1, 1, 1),
        max_log_growth: float = math.inf,
    ) -> "Box":
        """Decode regression offsets using this box as the anchor. Inverse of `offsets_from`."""
        ty, tx, th, tw = (offset / weight for offset, weight in zip(offsets, weights))
        anchor = self._in_whole_pixels(int(inclusive))
        cap = lit(max_log_growth)
        (y, x), height, width = anchor.centre, anchor.height, anchor.width
        box = Box.around(
            y + ty * height,
            x + tx * width,
            exp(least(th, cap)) * height,
            exp(least(tw, cap)) * width,
        )
        return box._in_whole_pixels(-int(inclusive))

    def jittered(self, stddev: float, seed: int, *key: Column | str) -> "Box":
        """Simulate an imperfect detection by shifting and resizing with Gaussian noise of the given `stddev`."""

        def sample_normal(name: str) -> Column:
            radius = sqrt(-2 * log1p(-uniform(seed, f"{name} radius", *key)))
            return (
                stddev * radius * cos(math.tau * uniform(seed, f"{name} angle", *key))
            )

        return self.moved_by([sample_normal(name) for name in CORNERS])
