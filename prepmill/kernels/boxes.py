"""Bounding boxes for a batch of images, stored as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from prepmill.kernels.lists import list_lengths, numbers, to_lists


class FlatBoxes(NamedTuple):
    """Parallel arrays holding each box's image row index, struct and coordinates (ymin, xmin, ymax, xmax)."""

    photo: np.ndarray
    entries: pa.StructArray
    corners: np.ndarray

    @classmethod
    def of(cls, box_lists: pa.Array) -> "FlatBoxes":
        entries = box_lists.flatten()
        corners = np.stack(
            [numbers(entries.field(name)) for name in ("ymin", "xmin", "ymax", "xmax")],
            axis=1,
        )
        return cls(
            np.repeat(np.arange(len(box_lists)), list_lengths(box_lists)),
            entries,
            corners,
        )

    def field(self, name: str) -> np.ndarray:
        return numbers(self.entries.field(name))

    def take(self, indices: np.ndarray) -> "FlatBoxes":
        return FlatBoxes(
            self.photo[indices], self.entries.take(indices), self.corners[indices]
        )


def areas(corners: np.ndarray) -> np.ndarray:
    return (corners[:, 2] - corners[:, 0]) * (corners[:, 3] - corners[:, 1])


def intersection_areas(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise intersection areas of the boxes in `left` and `right`."""
    sides = np.maximum(
        np.minimum(left[:, 2:], right[:, 2:]) - np.maximum(left[:, :2], right[:, :2]), 0
    )
    return sides[:, 0] * sides[:, 1]


def group_by_photo(
    values: np.ndarray | pa.Array, image_indices: np.ndarray, num_images: int
) -> pa.ListArray:
    """Group values into one list per image. The values must already be sorted by image index."""
    return to_lists(values, np.bincount(image_indices, minlength=num_images))
