"""Perturbation-based explanations that randomly mask input features: words of a text or segments of an image."""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from prepmill.functions.draws import random_bits
from prepmill.kernels.lists import to_matrix
from prepmill.kernels.streams import make_rng
from prepmill.operators.models.stored import try_call
from prepmill.operators.vision.images import VALUES_PER_BATCH, ImageShape

# Maps a matrix of images, one per row, to a matrix of class probabilities.
ImagePredictor = Callable[[np.ndarray], np.ndarray]
# Maps a text's words and a mask matrix (one row per sample, True keeps a word) to each sample's class index.
TextPredictor = Callable[[Sequence[str], np.ndarray], np.ndarray]


def _sample_masks(
    rng: np.random.Generator, n_samples: int, n_features: int
) -> np.ndarray:
    bits = np.unpackbits(
        np.frombuffer(rng.bytes(math.ceil(n_samples * n_features / 8)), np.uint8),
        count=n_samples * n_features,
    )
    return bits.reshape(n_samples, n_features).view(bool)


def find_anchor(
    predict: Callable[[np.ndarray], np.ndarray],
    n_features: int,
    seed: int,
    n_samples: int,
    min_precision: float,
) -> tuple[int, list[int], float]:
    """Return the predicted class, an anchor and the anchor's precision.

    An anchor is a small feature set that preserves the prediction when each other feature is masked with probability
    0.5. The search greedily adds the feature whose presence has the highest covariance with an unchanged prediction.
    Each candidate is evaluated on new samples, so feature selection does not inflate the reported precision.
    """
    rng, anchor = make_rng(seed), []
    predicted_class = predict(np.ones((1, n_features), bool))[0]
    while len(anchor) < n_features:
        masks = _sample_masks(rng, n_samples, n_features)
        masks[:, anchor] = True
        matches = predict(masks) == predicted_class
        if matches.mean() >= min_precision:
            return int(predicted_class), sorted(anchor), float(matches.mean())
        feature_scores = (matches - matches.mean()) @ masks
        feature_scores[anchor] = -np.inf
        anchor.append(int(feature_scores.argmax()))
    return int(predicted_class), sorted(anchor), 1.0


def make_text_predictor(
    classify: Callable[[list[str]], Sequence[int]], mask_token: str = "UNK"
) -> TextPredictor:
    """Wrap a classifier from texts to class indices as a `TextPredictor`, replacing masked words with `mask_token`."""
    return lambda words, masks: np.asarray(
        classify([" ".join(row) for row in np.where(masks, list(words), mask_token)])
    )


def anchor_words(
    words: Column,
    key: Column,
    predict: TextPredictor,
    n_samples: int = 1000,
    min_precision: float = 0.95,
    seed: int = 0,
) -> Column:
    """Find a small set of words that anchors the prediction, as a (`class_no`, `anchor`, `precision`) struct."""
    result_type = pa.struct(
        [
            ("class_no", pa.int32()),
            ("anchor", pa.list_(pa.string())),
            ("precision", pa.float64()),
        ]
    )

    def explain_row(
        row_words: list[str], row_seed: int
    ) -> tuple[int, list[str], float]:
        class_no, anchor, precision = find_anchor(
            lambda masks: predict(row_words, masks),
            len(row_words),
            row_seed,
            n_samples,
            min_precision,
        )
        return class_no, [row_words[i] for i in anchor], precision

    @arrow_udf("class_no int, anchor array<string>, precision double")
    def explain_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            map(explain_row, texts.to_pylist(), seeds.to_pylist()), result_type
        )

    return explain_batch(words, random_bits(seed, "anchor words", key))


def grid_segments(shape: ImageShape, patch_size: int) -> np.ndarray:
    """Return each pixel byte's segment id in a row-major grid of square patches shared by all channels."""
    _, row, column = np.indices(shape)
    return (
        row // patch_size * math.ceil(shape.width / patch_size) + column // patch_size
    ).ravel()


def _predict_masked(
    predict: ImagePredictor, image: np.ndarray, segments: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Predict probabilities for each mask, zeroing the segments where it is False. Large images use smaller batches."""
    mask_batches = np.array_split(
        masks, min(math.ceil(len(masks) * len(image) / VALUES_PER_BATCH), len(masks))
    )
    return np.concatenate(
        [predict((batch[:, segments] * image).astype(float)) for batch in mask_batches]
    )


def segment_weights(
    pixels: Column,
    key: Column,
    predict: ImagePredictor,
    segments: np.ndarray,
    top_k: int = 1,
    n_samples: int = 1000,
    seed: int = 0,
) -> Column:
    """Return (`class_no`, `weights`) for the `top_k` classes: each segment's contribution to the class probability.

    The weights are linear regression coefficients fitted on samples that mask each segment with probability 0.5. The
    result is null if the image is null or `predict` fails on it.
    """
    n_segments = int(segments.max()) + 1
    result_type = pa.list_(
        pa.struct([("class_no", pa.int32()), ("weights", pa.list_(pa.float64()))])
    )

    def fit_weights(data: pa.Array, row_seed: int) -> list[tuple[int, np.ndarray]]:
        images = to_matrix(data, len(segments))
        top_classes = np.argsort(-predict(images.astype(float))[0], kind="stable")[
            :top_k
        ]
        masks = _sample_masks(make_rng(row_seed), n_samples, n_segments)
        probabilities = _predict_masked(predict, images[0], segments, masks)[
            :, top_classes
        ]
        centred = masks - masks.mean(axis=0)
        weights = np.linalg.solve(
            centred.T @ centred + 1e-9 * np.eye(n_segments), centred.T @ probabilities
        )
        return list(zip(top_classes.tolist(), weights.T))

    @arrow_udf("array<struct<class_no int, weights array<double>>>")
    def explain_batch(data: pa.Array, seeds: pa.Array) -> pa.Array:
        results = (
            try_call(partial(fit_weights, data[i : i + 1], row_seed))
            for i, row_seed in enumerate(seeds.to_pylist())
        )
        return pa.array(
            [None if isinstance(result, Exception) else result for result in results],
            result_type,
        )

    return explain_batch(pixels, random_bits(seed, "segment weights", key))


def anchor_segments(
    pixels: Column,
    key: Column,
    predict: ImagePredictor,
    segments: np.ndarray,
    n_samples: int = 400,
    min_precision: float = 0.95,
    seed: int = 0,
) -> Column:
    """Find a small set of segments that anchors the prediction, as a (`class_no`, `anchor`, `precision`) struct."""
    result_type = pa.struct(
        [
            ("class_no", pa.int32()),
            ("anchor", pa.list_(pa.int32())),
            ("precision", pa.float64()),
        ]
    )

    def explain_row(image: np.ndarray, row_seed: int) -> tuple[int, list[int], float]:
        def classify(masks: np.ndarray) -> np.ndarray:
            return _predict_masked(predict, image, segments, masks).argmax(axis=1)

        return find_anchor(
            classify, int(segments.max()) + 1, row_seed, n_samples, min_precision
        )

    @arrow_udf("class_no int, anchor array<int>, precision double")
    def explain_batch(data: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            map(explain_row, to_matrix(data, len(segments)), seeds.to_pylist()),
            result_type,
        )

    return explain_batch(pixels, random_bits(seed, "anchor segments", key))
