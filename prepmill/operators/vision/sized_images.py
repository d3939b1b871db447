"""Equal model inputs from images of differing sizes, with their boxes moved along.

A row has an `image_id`, its own `height` and `width`, `pixels` as unsigned bytes by channel, row and column, and
`objects` with corners in fractions of the image. Sizes, draws and boxes are columns; only the pixels reach Python.
Pixels that are stored in another form are decoded there, one image at a time, so no batch of whole images ever exists.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, rint, transform, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepmill.functions.boxes import CORNERS, Box
from prepmill.functions.columns import evaluate_once
from prepmill.functions.draws import random_below, random_bits, uniform
from prepmill.kernels.lists import split_batch_by_size, split_batches_by_rows, numbers
from prepmill.kernels.streams import make_rng
from prepmill.operators.vision.annotations import ground_truth_boxes
from prepmill.operators.vision.images import VALUES_PER_BATCH, sample_bilinearly

# From the stored bytes of an image, its height and its width, to its pixels.
Decoder = Callable[[bytes, int, int], bytes]

_BYTES_PER_BATCH = 4 << 20


def _transform_images(
    images: DataFrame,
    inputs: Sequence[str],
    view: Callable,
    added: str,
    side: int,
    decode: Decoder | None,
) -> DataFrame:
    """Replace `pixels` by the columns `added`, which `view` makes of an image and its `inputs`, a few at a time."""
    fields = to_arrow_schema(StructType.fromDDL(added))

    def of_row(pixels: bytes, height: int, width: int, **choices) -> tuple:
        pixels = decode(pixels, height, width) if decode else pixels
        return view(
            np.frombuffer(pixels, np.uint8)
            .reshape(1, -1, height, width)
            .transpose(0, 2, 3, 1),
            **choices,
        )

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.select(["pixels", "height", "width", *inputs]).to_pylist()
        made = pa.record_batch(list(zip(*(of_row(**row) for row in rows))), fields)
        kept = batch.drop_columns("pixels")
        return pa.record_batch(
            kept.columns + made.columns, kept.column_names + made.column_names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, 1 + VALUES_PER_BATCH // side**2):
            yield from map(
                step,
                split_batch_by_size(
                    batch, numbers(pc.binary_length(batch["pixels"])), _BYTES_PER_BATCH
                ),
            )

    return images.mapInArrow(
        run, f"{images.drop('pixels').schema.toNullable().toDDL()}, {added}"
    )


def _corner_lists(boxes: Column | str) -> Column:
    return transform(boxes, lambda box: array(*(box[name] for name in CORNERS)))


@dataclass(frozen=True)
class DetectorInputs:
    """Normalized images whose longer side is resized to `size`, padded with zeros up to a multiple of `stride`.

    With a `zoom` range, each is also rescaled at random; what then exceeds `size` is cropped at a random offset.
    """

    size: int
    stride: int = 1
    zoom: tuple[float, float] = (1.0, 1.0)
    # The mean and deviation of red, green and blue in natural photos, on a scale from 0 to 1.
    means: tuple[float, ...] = (0.485, 0.456, 0.406)
    deviations: tuple[float, ...] = (0.229, 0.224, 0.225)
    seed: int = 0

    def build(self, images: DataFrame, decode: Decoder | None = None) -> DataFrame:
        """Replace pixels and objects by `image` (by row, column and channel), `boxes` and `labels`, without crowds.

        Half of the images are `flipped`. Beside its original size, each gets its `scaled_height` and `scaled_width`,
        and the `scale_y`, `scale_x`, `offset_y` and `offset_x` that lead from its pixels to the input's.
        """
        size = self.size
        seed = self.seed
        padded = -(-self.size // self.stride) * self.stride
        means, deviations = self.means, self.deviations
        zoom = self.zoom[0] + (self.zoom[1] - self.zoom[0]) * uniform(
            seed, "zoom", "image_id"
        )
        rows = images.withColumn("flipped", uniform(seed, "flip", "image_id") < 0.5)
        for side, axis in (("height", "y"), ("width", "x")):
            scaled = greatest(
                rint(zoom * size * col(side) / greatest("height", "width")).cast("int"),
                lit(1),
            )
            offset = random_below(
                greatest(scaled - size, lit(0)) + 1, seed, f"offset {axis}", "image_id"
            )
            found = {
                f"scaled_{side}": scaled,
                f"scale_{axis}": scaled / col(side),
                f"offset_{axis}": offset,
            }
            rows = rows.withColumns(found)

        def move(box: Box) -> Box:
            turned = Box(
                *(
                    when(col("flipped"), a).otherwise(b)
                    for a, b in zip(box.mirrored(1), box)
                )
            )
            resized = turned.scaled(col("scaled_height"), col("scaled_width"))
            return resized.shifted(-col("offset_y"), -col("offset_x")).clipped(
                (0, 0, size - 1, size - 1)
            )

        def places(side: int, scaled: int, offset: int) -> np.ndarray:
            return (
                (np.arange(offset, min(scaled, offset + size))[None] + 0.5)
                * side
                / scaled
                - 0.5
            ).clip(0, side - 1)

        def view(
            image, flipped, scaled_height, scaled_width, offset_y, offset_x
        ) -> tuple[np.ndarray]:
            _, height, width, _ = image.shape
            down = places(height, scaled_height, offset_y)
            across = places(width, scaled_width, offset_x)
            (resized,) = sample_bilinearly(
                image[:, :, ::-1] if flipped else image, down, across
            )
            canvas = np.zeros((padded, padded, resized.shape[2]))
            canvas[: down.size, : across.size] = (resized / 255 - means) / deviations
            return (canvas.ravel(),)

        rows = rows.withColumn(
            "objects", evaluate_once(ground_truth_boxes(move, crowds=False))
        )
        rows = rows.withColumns(
            {"boxes": _corner_lists("objects"), "labels": col("objects.label")}
        ).drop("objects")
        choices = ["flipped", "scaled_height", "scaled_width", "offset_y", "offset_x"]
        return _transform_images(
            rows, choices, view, "image array<double>", padded, decode
        )


@dataclass(frozen=True)
class BoxAwareCrop:
    """Random windows that hold at least the share `min_cover` of some object, resized to `size` less channel `means`.

    A window's width over its height lies within `ratios`, and it has at least the share `min_area` of the image.
    An image without objects counts as one object, and after `attempts` misses the whole image is taken.
    """

    size: int
    means: Sequence[float]
    ratios: tuple[float, float] = (0.75, 1.33)
    min_area: float = 0.05
    min_cover: float = 0.1
    attempts: int = 100
    seed: int = 0

    def build(self, images: DataFrame, decode: Decoder | None = None) -> DataFrame:
        """Per `image_id`: `offset_y`, `offset_x`, `crop_height`, `crop_width`, `flipped` and the `image`."""
        height, width = col("height"), col("width")
        choices = {
            "boxes": _corner_lists(
                ground_truth_boxes(
                    lambda box: box.scaled(height, width).clipped((0, 0, height, width))
                )
            ),
            "stream": random_bits(self.seed, "crop", "image_id"),
            "flipped": uniform(self.seed, "flip crop", "image_id") < 0.5,
        }
        window = ["offset_y", "offset_x", "crop_height", "crop_width"]
        added = f"{' int, '.join(window)} int, image array<double>"
        rows = images.withColumns(choices).drop("objects")
        views = _transform_images(
            rows, list(choices), self._view, added, self.size, decode
        )
        return views.select("image_id", *window, "flipped", "image")

    def _view(
        self, image: np.ndarray, boxes: list, stream: int, flipped: bool
    ) -> tuple:
        top, left, height, width = self._window(
            *image.shape[1:3], boxes, make_rng(stream)
        )
        crop = image[:, top : top + height, left : left + width]
        steps = np.arange(self.size)[None]
        rows = steps * height / self.size
        columns = steps * width / self.size
        resized = sample_bilinearly(
            crop[:, :, ::-1] if flipped else crop, rows, columns
        )
        return top, left, height, width, (resized - self.means).ravel()

    def _window(
        self, height: int, width: int, boxes: list, random: np.random.Generator
    ) -> Sequence[int]:
        corners = np.array(boxes or [[0, 0, height, width]], float)
        heights = np.arange(1, height + 1)
        for _ in range(self.attempts):
            widths = np.rint(heights * random.uniform(*self.ratios)).astype(int)
            fitting = np.flatnonzero(
                (widths <= width)
                & (heights * widths / (height * width) >= self.min_area)
            )
            if not len(fitting):
                continue
            sides = np.array([heights, widths])[:, random.choice(fitting)]
            origin = random.integers((height, width) - sides, endpoint=True)
            held = (
                (
                    np.minimum(corners[:, 2:], origin + sides)
                    - np.maximum(corners[:, :2], origin)
                )
                .clip(0)
                .prod(1)
            )
            if (
                held >= self.min_cover * (corners[:, 2:] - corners[:, :2]).prod(1)
            ).any():
                return [*origin.tolist(), *sides.tolist()]
        return 0, 0, height, width
