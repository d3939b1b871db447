"""Adversarial robustness of image classifiers, measured by brightening or darkening square patches."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from prepmill.kernels.lists import split_batches_by_rows, matrix_to_binary, to_matrix
from prepmill.kernels.streams import make_rng
from prepmill.operators.explanations.masking import ImagePredictor
from prepmill.operators.vision.images import ImageShape


def _square_perturbations(
    shape: ImageShape, max_count: int, rng: np.random.Generator
) -> np.ndarray:
    """Generate all single-square perturbations, or a random sample of `max_count` if there are more.

    Each square spans half the image's shorter side and has a sign of +1 or -1 per channel.
    """
    patch_size = max(min(shape.height, shape.width) // 2, 1)
    positions = product(
        range(shape.height - patch_size + 1), range(shape.width - patch_size + 1)
    )
    candidates = list(product(positions, product((1, -1), repeat=shape.channels)))
    if len(candidates) > max_count:
        candidates = [
            candidates[i] for i in rng.choice(len(candidates), max_count, replace=False)
        ]
    perturbations = np.zeros((len(candidates), *shape), np.int8)
    for perturbation, ((top, left), signs) in zip(perturbations, candidates):
        perturbation[:, top : top + patch_size, left : left + patch_size] = np.reshape(
            signs, (-1, 1, 1)
        )
    return perturbations.reshape(len(candidates), -1)


class SquareAttack:
    """Searches for an adversarial image within an L-infinity distance of `epsilon` from the original pixel bytes.

    Each step scores a set of square perturbations and keeps the one with the highest score for any other class, until
    the prediction flips or `max_queries` images, including the original, have been scored.
    """

    def __init__(
        self,
        predict: ImagePredictor,
        shape: ImageShape,
        epsilon: int = 32,
        max_queries: int = 1000,
        queries_per_step: int = 250,
        seed: int = 0,
    ):
        self._predict = predict
        self._shape = shape
        self._strength = epsilon
        self._steps = []
        rng = make_rng(seed)
        remaining_queries = max_queries - 1
        while remaining_queries > 0:
            self._steps.append(
                _square_perturbations(
                    shape, min(remaining_queries, queries_per_step), rng
                )
            )
            remaining_queries -= len(self._steps[-1])

    def _search(
        self, original: np.ndarray, original_class: int
    ) -> tuple[np.ndarray, int]:
        """Return the nearest adversarial image (by L2 distance) from the first successful step, and its class.

        If no step flips the prediction, return the original image and class.
        """
        upper_bound = np.minimum(original.astype(int) + self._strength, 255).astype(
            np.uint8
        )
        lower_bound = np.maximum(original.astype(int) - self._strength, 0).astype(
            np.uint8
        )
        current = original
        for perturbations in self._steps:
            candidates = np.where(
                perturbations > 0,
                upper_bound,
                np.where(perturbations < 0, lower_bound, current),
            )
            scores = self._predict(candidates.astype(float))
            flip_indices = np.flatnonzero(scores.argmax(axis=1) != original_class)
            if len(flip_indices):
                nearest = flip_indices[
                    np.square(candidates[flip_indices] - original.astype(int))
                    .sum(axis=1)
                    .argmin()
                ]
                return candidates[nearest], scores[nearest].argmax()
            current = candidates[
                np.delete(scores, original_class, axis=1).max(axis=1).argmax()
            ]
        return original, original_class

    def _attack_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, self._shape.images_per_step):
            originals = to_matrix(batch["pixels"], self._shape.size)
            original_classes = self._predict(originals.astype(float)).argmax(axis=1)
            adversarial, adversarial_classes = map(
                np.array, zip(*map(self._search, originals, original_classes))
            )
            results = {
                "prediction": original_classes.astype(np.int32),
                "adversarial": matrix_to_binary(adversarial),
                "adversarial_prediction": adversarial_classes.astype(np.int32),
                "flipped": original_classes != adversarial_classes,
                "l2_error": np.linalg.norm(
                    adversarial - originals.astype(float), axis=1
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "pixels"}
                | results
            )

    def run(self, images: DataFrame) -> DataFrame:
        """Replace `pixels` with the `adversarial` image, both predictions, a `flipped` flag and the L2 distance."""
        result_ddl = "prediction int, adversarial binary, adversarial_prediction int, flipped boolean, l2_error double"
        return images.mapInArrow(
            self._attack_batches,
            f"{images.drop('pixels').schema.toDDL()}, {result_ddl}",
        )


def flip_rates(attacks: DataFrame) -> DataFrame:
    """Compute the image count, attack success rate and mean L2 distance of successful attacks per predicted class."""
    return attacks.groupBy("prediction").agg(
        expr("count(*) AS n"),
        expr("avg(int(flipped)) AS flip_rate"),
        expr("avg(if(flipped, l2_error, NULL)) AS mean_l2_error"),
    )
