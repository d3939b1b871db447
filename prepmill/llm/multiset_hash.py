"""Incremental document fingerprints using a lattice-based multiset hash (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo a power of two.
Addition is commutative, so paragraph order does not matter and edits can be applied without rehashing the rest of the
text. Vector entries are small and zero-centred, so the sum is also a random projection of the paragraph counts and can
be used to estimate the similarity of two texts. Fingerprints are not designed to resist forgery.
"""

import hashlib
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

from prepmill.kernels.lists import apply_in_chunks, matrix_to_binary, to_matrix
from prepmill.llm.documents import iter_text_bytes

_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class MultisetHash:
    """Computes binary fingerprints of `lanes` little-endian `lane_bits`-bit integers. All operations are row-wise.

    Paragraphs are the non-empty segments between `separator`s, including duplicates. Null or empty text hashes to all
    zeros, and a null fingerprint is treated as all zeros.

    Repeat counts below 2 ** (`lane_bits` - 1) are distinguishable. Use 16 bits for individual documents, and 32 for
    logs or the running fingerprint of an entire collection.
    """

    lanes: int = 256
    separator: str = "\n"
    lane_bits: int = 16

    def __post_init__(self):
        if self.lanes < 1 or not self.separator or self.lane_bits not in (16, 32, 64):
            raise ValueError(
                "need lanes >= 1, a separator, and lane_bits of 16, 32 or 64"
            )

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of `text`."""

        @arrow_udf("binary")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return matrix_to_binary(self._sums(texts))

        return fingerprint(text)

    def edited(
        self,
        fingerprint: Column,
        inserted: Column | None = None,
        deleted: Column | None = None,
    ) -> Column:
        """Update a fingerprint by adding the paragraphs in the `inserted` text and subtracting those in `deleted`."""

        @arrow_udf("binary")
        def edit(
            fingerprints: pa.Array, inserted: pa.Array, deleted: pa.Array
        ) -> pa.Array:
            return matrix_to_binary(
                self._vectors(fingerprints) + self._sums(inserted) - self._sums(deleted)
            )

        return edit(
            fingerprint,
            *(lit("") if text is None else text for text in (inserted, deleted)),
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of paragraphs (0 to 1) that two texts share, given their fingerprints.

        Uses the Tanimoto coefficient, which is 1 only for identical vectors. 16-bit lanes overflow beyond roughly
        20,000 paragraphs or 250 repeats of one paragraph; this invalidates the estimate, but edits remain exact.
        """

        def compute_tanimoto(left: pa.Array, right: pa.Array) -> pa.Array:
            a, b = (self._vectors(side).astype(np.float64) for side in (left, right))
            intersection = np.vecdot(a, b)
            union = np.vecdot(a, a) + np.vecdot(b, b) - intersection
            return pa.array(
                np.divide(
                    intersection, union, out=np.ones(len(a)), where=union > 0
                ).clip(0, 1)
            )

        @arrow_udf("double")
        def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
            return apply_in_chunks(compute_tanimoto, _ROWS_PER_BATCH, left, right)

        return estimate_similarity(left, right)

    @property
    def _lane(self) -> np.dtype:
        return np.dtype(f"<i{self.lane_bits // 8}")

    def _vectors(self, fingerprints: pa.Array) -> np.ndarray:
        width = self.lanes * self._lane.itemsize
        return to_matrix(fingerprints.fill_null(bytes(width)), width).view(self._lane)

    def _sums(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), self.lanes), self._lane)
        separator = self.separator.encode()
        for total, text in zip(sums, iter_text_bytes(texts)):
            for paragraphs in batched(
                filter(None, text.split(separator)), _ROWS_PER_BATCH
            ):
                digests = b"".join(
                    hashlib.shake_128(paragraph).digest(self.lanes)
                    for paragraph in paragraphs
                )
                # Set the low bit: odd values in [-127, 127] have zero mean, unlike the full int8 range.
                total += (
                    (np.frombuffer(digests, np.int8) | 1)
                    .reshape(-1, self.lanes)
                    .sum(0, dtype=self._lane)
                )
        return sums
