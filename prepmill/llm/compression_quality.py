"""Compression-based quality classifier: a text scores higher if a dictionary of good texts compresses it better.

No feature extraction is needed. Two Zstandard dictionaries are trained on a bounded sample of labelled texts and
shipped in the task closure, so scoring requires no shuffle.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    exp,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from prepmill.llm.documents import DocumentColumns, iter_text_bytes, sample_by_label
from prepmill.sources import files
from prepmill.workspace import materialize

# Compress in windows of this size, since a dictionary only helps until back-references into the text itself dominate.
WINDOW_BYTES = 1024
WINDOWS_PER_EXAMPLE = 4

_LEVEL = 3
_SEGMENT_BYTES, _MATCH_BYTES = 200, 8
# Short texts are noisy, so savings are smoothed towards the mean with a prior worth this many bytes.
_PRIOR_BYTES = WINDOW_BYTES // 4
_NEWTON_STEPS = 50


def _sample_windows(text: Column) -> Column:
    """Extract up to `WINDOWS_PER_EXAMPLE` windows, evenly spaced across a non-empty text."""
    count = least(ceil(octet_length(text) / WINDOW_BYTES), lit(WINDOWS_PER_EXAMPLE))
    starts = transform(
        sequence(lit(0), count - 1),
        lambda i: (i * octet_length(text) / count).cast("int"),
    )
    return transform(
        starts, lambda start: substring(text.cast("binary"), start + 1, WINDOW_BYTES)
    )


def _build_dictionary(windows: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary on the distinct windows, or concatenate them if they fit in `size` bytes."""
    windows = sorted(set(windows), key=lambda window: (zlib.crc32(window), window))
    if sum(map(len, windows)) <= size:
        return b"\n".join([b"", *windows])
    return zstandard.train_dictionary(
        size, windows, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=_LEVEL
    ).as_bytes()


def _fit_sigmoid(
    values: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression and return its slope and intercept.

    Platt's soft targets keep both finite when the classes are separable.
    """
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    scale = values.std() or 1.0
    inputs = np.column_stack([(values - values.mean()) / scale, np.ones(len(values))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0] / scale), float(coefs[1] - coefs[0] * values.mean() / scale)


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries for bad and good text, with a sigmoid mapping per-byte savings to a probability."""

    bad: bytes
    good: bytes
    usual_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels: DataFrame,
        max_examples: int = 4000,
        dictionary_bytes: int = 110 << 10,
        seed: int = 0,
        fields: DocumentColumns = DocumentColumns(),
    ) -> Self:
        """Train on at most `max_examples` labelled documents. `labels` has two columns: id, and 1 (good) or 0 (bad).

        The dictionaries are trained on windows from about two thirds of the sampled texts. The rest are held out, with
        no duplicates across the split, and used in full to calibrate the score, weighted by label frequency. Other
        labels and empty texts are ignored. If the calibration set is missing a class, the model predicts the smoothed
        fraction of good labels, or 0.5 when there are no labels.
        """
        labels = (
            labels.toDF("id", "label")
            .where(col("label").isin(0, 1))
            .select("id", col("label") == 1)
        )
        sample_df, counts = sample_by_label(docs_df, labels, fields, max_examples, seed)
        sample_df = materialize(sample_df)
        text = col("text")
        is_holdout = pmod(xxhash64(text), lit(3)) == 0

        windows = (
            sample_df.where(~is_holdout)
            .select("label", explode(_sample_windows(text)))
            .collect()
        )
        windows_by_class = (
            [window for label, window in windows if label == is_good]
            for is_good in (False, True)
        )
        model = cls(
            *(
                _build_dictionary(class_windows, dictionary_bytes)
                for class_windows in windows_by_class
            )
        )

        holdout = (
            sample_df.where(is_holdout)
            .select("label", model.bytes_saved(text), octet_length(text))
            .collect()
        )
        if len({row[0] for row in holdout}) < 2:
            return replace(
                model,
                intercept=float(
                    np.log((counts.get(True, 0) + 1) / (counts.get(False, 0) + 1))
                ),
            )
        label, saved_bytes, sizes = np.array(sorted(holdout), np.int64).T
        weights = (np.array([counts[False], counts[True]]) / np.bincount(label))[label]
        mean_saving = float(np.average(saved_bytes / sizes, weights=weights))
        savings = (saved_bytes + mean_saving * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)
        return cls(
            model.bad,
            model.good,
            mean_saving,
            *_fit_sigmoid(savings, label == 1, weights / weights.mean()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write both dictionaries and the calibration parameters to a new directory."""
        files.write_bytes(spark, f"{path}/bad.dict", self.bad)
        files.write_bytes(spark, f"{path}/good.dict", self.good)
        calibration = {
            "usual_saving": self.usual_saving,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        files.write_json(spark, f"{path}/calibration.json", calibration)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        dictionaries = (
            files.read_bytes(spark, f"{path}/{label}.dict") for label in ("bad", "good")
        )
        return cls(*dictionaries, **files.read_json(spark, f"{path}/calibration.json"))

    def bytes_saved(self, text: Column) -> Column:
        """Return the bytes saved by compressing the full text with the good dictionary instead of the bad one."""
        dictionaries = (self.bad, self.good)

        @arrow_udf("bigint")
        def bytes_saved(texts: pa.Array) -> pa.Array:
            compress_bad, compress_good = (
                zstandard.ZstdCompressor(
                    _LEVEL, zstandard.ZstdCompressionDict(content), write_dict_id=False
                ).compress
                for content in dictionaries
            )

            def compute_saving(text: bytes) -> int:
                windows = (
                    text[start : start + WINDOW_BYTES]
                    for start in range(0, len(text), WINDOW_BYTES)
                )
                return sum(
                    len(compress_bad(window)) - len(compress_good(window))
                    for window in windows
                )

            return pa.array(map(compute_saving, iter_text_bytes(texts)), pa.int64())

        return bytes_saved(text)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, independent of other rows. Null or empty text scores 0."""
        size = octet_length(text).cast("bigint")
        saving = (self.bytes_saved(text) + self.usual_saving * _PRIOR_BYTES) / (
            size + _PRIOR_BYTES
        )
        return when(
            size > 0, 1 / (1 + exp(-(self.slope * saving + self.intercept)))
        ).otherwise(0.0)
