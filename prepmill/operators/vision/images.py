"""Preprocessing for decoded images stored as unsigned bytes in channel, height, width (CHW) order."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    length,
    lit,
    sequence,
    struct,
)

from prepmill.functions.draws import random_below, uniform
from prepmill.kernels.lists import (
    apply_in_chunks,
    matrix_to_binary,
    matrix_to_lists,
    numbers,
    to_matrix,
)

# Approximate number of pixel values held in memory as doubles at once.
VALUES_PER_BATCH = 1 << 18


class ImageShape(NamedTuple):
    """The dimensions of an image stored as bytes in CHW order."""

    channels: int
    height: int
    width: int

    @property
    def size(self) -> int:
        return math.prod(self)

    @property
    def images_per_step(self) -> int:
        return max(VALUES_PER_BATCH // self.size, 1)

    def fits(self, pixels_col: str = "pixels") -> Column:
        """Check whether the byte length of `pixels_col` matches this shape. The result is never null."""
        return length(pixels_col).eqNullSafe(self.size)

    def unpack(self, pixels: pa.Array) -> np.ndarray:
        """Unpack a batch of images into an array of shape (batch, height, width, channels)."""
        return to_matrix(pixels, self.size).reshape(-1, *self).transpose(0, 2, 3, 1)


def standardize_image(pixels: Column, shape: ImageShape) -> Column:
    """Standardize each image to zero mean and unit variance, in HWC order. Constant images become all zeros."""

    @arrow_udf("array<double>")
    def standardize(data: pa.Array) -> pa.Array:
        values = shape.unpack(data).reshape(len(data), shape.size).astype(float)
        std = np.maximum(values.std(axis=1, keepdims=True), shape.size**-0.5)
        return matrix_to_lists((values - values.mean(axis=1, keepdims=True)) / std)

    return standardize(pixels)


def sample_bilinearly(
    images: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sample each image at its own fractional row and column coordinates using bilinear interpolation.

    The last row and column are replicated up to the image boundary. Samples outside the image are 0.
    """
    for axis, coords in ((1, rows), (2, columns)):
        coords = np.expand_dims(coords, (3 - axis, 3))
        last = images.shape[axis] - 1
        floor = np.floor(coords).astype(int)
        low, high = (
            np.take_along_axis(images, np.clip(i, 0, last), axis).astype(float)
            for i in (floor, floor + 1)
        )
        images = (low + (high - low) * (coords - floor)) * (
            (floor >= 0) & (floor <= last)
        )
    return images


def resize_and_crop(
    pixels: Column,
    shape: ImageShape,
    short_side: int,
    crop_size: int,
    means: Sequence[float],
    stds: Sequence[float] = (1,),
) -> Column:
    """Resize (preserving aspect ratio), center-crop and normalize images for evaluation. The output is in HWC order."""

    def source_coords(side: int) -> np.ndarray:
        resized = side * short_side // min(shape.height, shape.width)
        return (
            (np.arange(crop_size)[None] + (resized - crop_size) // 2) * side / resized
        )

    def transform_chunk(data: pa.Array) -> pa.Array:
        cropped = sample_bilinearly(
            shape.unpack(data), source_coords(shape.height), source_coords(shape.width)
        )
        return matrix_to_lists((cropped - means) / stds)

    @arrow_udf("array<double>")
    def prepare(data: pa.Array) -> pa.Array:
        return apply_in_chunks(transform_chunk, shape.images_per_step, data)

    return prepare(pixels)


def augment(
    images: DataFrame,
    key: str,
    shape: ImageShape,
    epochs: int,
    padding: int = 4,
    zoom: tuple[float, float] = (1.0, 1.0),
    seed: int = 0,
) -> DataFrame:
    """Replace `pixels` with one randomly `augmented` image per `epoch`, with the same shape and layout.

    Each image is resized by a `scale` within `zoom`, zero-padded, cropped at (`offset_y`, `offset_x`) and `flipped`
    with probability 0.5. Use those columns to transform its boxes, and the same key and seed to transform its masks.
    """

    def transform_chunk(data: pa.Array, params: pa.Array) -> pa.Array:
        scale, offset_y, offset_x, flipped = (
            numbers(param)[:, None] for param in params.flatten()
        )
        rows = (np.arange(shape.height) + offset_y - padding) / scale
        columns = (np.arange(shape.width) + offset_x - padding) / scale
        cropped = sample_bilinearly(
            shape.unpack(data), rows, np.where(flipped, columns[:, ::-1], columns)
        )
        return matrix_to_binary(np.rint(cropped).astype(np.uint8).transpose(0, 3, 1, 2))

    @arrow_udf("binary")
    def prepare(data: pa.Array, params: pa.Array) -> pa.Array:
        return apply_in_chunks(transform_chunk, shape.images_per_step, data, params)

    def random_offset(axis: str, side: int) -> Column:
        max_offset = greatest(F.floor(col("scale") * side) - side, lit(0)) + 2 * padding
        return random_below(max_offset + 1, seed, f"offset {axis}", key, "epoch").cast(
            "int"
        )

    epoch_images = images.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    epoch_images = epoch_images.withColumn(
        "scale", zoom[0] + (zoom[1] - zoom[0]) * uniform(seed, "zoom", key, "epoch")
    )
    params = {
        "offset_y": random_offset("y", shape.height),
        "offset_x": random_offset("x", shape.width),
        "flipped": uniform(seed, "flip", key, "epoch") < 0.5,
    }
    augmented = prepare("pixels", struct("scale", *params))
    return (
        epoch_images.withColumns(params)
        .withColumn("augmented", augmented)
        .drop("pixels")
    )
