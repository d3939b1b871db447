"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model has a fixed size and is trained with stochastic gradient descent on a bounded sample. Inference runs on the
executors and requires no shuffle.
"""

import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from prepmill.functions.columns import named
from prepmill.kernels.lists import to_matrix
from prepmill.llm.documents import DocumentColumns, iter_text_bytes, sample_by_label
from prepmill.operators.models.stored import probabilities
from prepmill.sources import files

UNDETERMINED = "und"
# Number of subwords per training example, sampled from across the full text.
SUBWORDS_PER_EXAMPLE = 512

_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SUBWORDS_PER_BATCH = 1 << 16
_BATCH_ROWS = 32
# Train and calibrate at each of these lengths so that scores are also reliable for one- or two-word texts.
_EXAMPLE_LENGTHS = (8, 16, 32, 64, 128, SUBWORDS_PER_EXAMPLE)
_THRESHOLD_RANGE = (0.55, 0.8)


def _hash_subwords(text: bytes) -> np.ndarray:
    """Hash the character 2- to 4-grams of each lowercased word into buckets. Word boundaries count as characters."""
    codepoints = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    codepoints = codepoints * is_letter
    within_word_masks = (
        is_letter[:-1] | is_letter[1:],
        is_letter[1:-1],
        is_letter[1:-2] & is_letter[2:-1],
    )
    hashes = (codepoints + 1) * _HASH_MULTIPLIER
    ngram_hashes = []
    for offset, is_valid in enumerate(within_word_masks, 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ codepoints[offset:]
        ) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes[is_valid])
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


def _sample_subwords(text: Column, seed: int) -> Column:
    def sample_from_text(text: bytes) -> np.ndarray | None:
        subwords = _hash_subwords(text)
        rng = np.random.default_rng([seed, zlib.crc32(text)])
        return (
            rng.choice(subwords, SUBWORDS_PER_EXAMPLE).astype(np.int32)
            if len(subwords)
            else None
        )

    @arrow_udf("array<int>")
    def sample_subwords(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(sample_from_text, iter_text_bytes(texts)), pa.list_(pa.int32())
        )

    return sample_subwords(text)


def _mean_embedding(embeddings: np.ndarray, subwords: np.ndarray) -> np.ndarray:
    total = np.zeros(embeddings.shape[1])
    for start in range(0, len(subwords), _SUBWORDS_PER_BATCH):
        vectors = embeddings.take(subwords[start : start + _SUBWORDS_PER_BATCH], axis=0)
        total += np.ones(len(vectors), np.float32) @ vectors
    return total / max(len(subwords), 1)


def _descend(
    examples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train with SGD, updating `weights` in place, and return the embeddings.

    Embeddings are zero-initialized, so unseen subwords carry no signal.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, len(weights)), np.float32)
    for step in range(steps):
        batch_indices = rng.integers(len(examples), size=_BATCH_ROWS)
        length = _EXAMPLE_LENGTHS[step % len(_EXAMPLE_LENGTHS)]
        start = rng.integers(SUBWORDS_PER_EXAMPLE - length + 1)
        subwords = examples[batch_indices, start : start + length]
        pooled = embeddings[subwords].mean(1)
        errors = probabilities(pooled @ weights)
        errors[np.arange(_BATCH_ROWS), labels[batch_indices]] -= 1
        errors *= learning_rate * (1 - step / steps)
        np.subtract.at(embeddings, subwords, (errors @ weights.T / length)[:, None])
        weights -= pooled.T @ errors / _BATCH_ROWS
    return embeddings


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, false_rejection_rate: float
) -> tuple[float, float]:
    """Fit the inverse temperature and rejection threshold on held-out logits of shape (length, example, language)."""
    num_languages = logits.shape[-1]
    # Label smoothing keeps the scale finite when every held-out example is classified correctly.
    targets = (np.eye(num_languages)[labels] * logits[..., 0].size + 1) / (
        logits[..., 0].size + num_languages
    )
    scale = max(
        np.geomspace(0.1, 10, 25),
        key=lambda s: (targets * np.log(probabilities(s * logits) + 1e-12)).sum(),
    )
    scores = probabilities(scale * logits[-1]).max(-1)
    return float(scale), float(
        np.clip(
            np.quantile(scores, false_rejection_rate, method="lower"), *_THRESHOLD_RANGE
        )
    )


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Language classifier with an embedding per subword bucket, calibrated softmax weights and a score threshold."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        language_col: str = "lang",
        max_examples: int = 8000,
        embedding_dim: int = 8,
        steps: int = 1500,
        learning_rate: float = 1.0,
        false_rejection_rate: float = 0.001,
        seed: int = 0,
        fields: DocumentColumns = DocumentColumns(),
    ) -> Self:
        """Train on at most `max_examples` documents with a non-null id and `language_col` and at least one letter.

        Every fifth example per language is held out to calibrate the scores and choose a threshold that targets
        `false_rejection_rate`, clipped to [0.55, 0.8]. With no training examples, the model labels every text as
        undetermined and rejects only texts without letters.
        """
        labels = docs_df.select(named(fields.id), named(language_col).cast("string"))
        sample_df = sample_by_label(docs_df, labels, fields, max_examples, seed).rows
        subwords_col = _sample_subwords(col("text"), seed).alias("subwords")
        sample = (
            sample_df.select("label", xxhash64("text").alias("digest"), subwords_col)
            .toArrow()
            .drop_null()
        )
        sample = sample.take(
            sample.select(["label", "digest"])
            .to_pandas()
            .drop_duplicates()
            .index.to_numpy()
        )
        sample = sample.sort_by([("label", "ascending"), ("digest", "ascending")])
        if not len(sample):
            return cls(
                [UNDETERMINED],
                np.zeros((1 << _BUCKET_BITS, 1), np.float32),
                np.zeros((1, 1)),
                0.0,
            )

        languages, label_starts, labels = np.unique(
            sample["label"].to_numpy(), return_index=True, return_inverse=True
        )
        examples = to_matrix(sample["subwords"].combine_chunks(), SUBWORDS_PER_EXAMPLE)
        is_holdout = (np.arange(len(labels)) - label_starts[labels]) % 5 == 4
        rng = np.random.default_rng(seed)
        weights = rng.normal(
            0, embedding_dim**-0.5, (embedding_dim, len(languages))
        ).astype(np.float32)
        embeddings = _descend(
            examples[~is_holdout],
            labels[~is_holdout],
            weights,
            steps,
            learning_rate,
            rng,
        )
        scale, threshold = 1.0, _THRESHOLD_RANGE[0]
        if is_holdout.any():
            pooled = np.stack(
                [
                    embeddings[examples[is_holdout, :length]].mean(1)
                    for length in _EXAMPLE_LENGTHS
                ]
            )
            scale, threshold = _calibrate(
                pooled @ weights, labels[is_holdout], false_rejection_rate
            )
        return cls(languages.tolist(), embeddings, weights * scale, threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory so that other corpora can be filtered consistently."""
        files.write_bytes(
            spark, f"{path}/embeddings.f32", self.embeddings.astype("<f4").tobytes()
        )
        softmax = {
            "languages": self.languages,
            "weights": self.weights.tolist(),
            "threshold": self.threshold,
        }
        files.write_json(spark, f"{path}/softmax.json", softmax)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        softmax = files.read_json(spark, f"{path}/softmax.json")
        values = np.frombuffer(files.read_bytes(spark, f"{path}/embeddings.f32"), "<f4")
        embeddings = values.reshape(1 << _BUCKET_BITS, -1)
        return cls(
            softmax["languages"],
            embeddings,
            np.array(softmax["weights"]),
            softmax["threshold"],
        )

    def identify(self, text: Column) -> Column:
        """Predict the full text's language and its probability, as a struct (`language`, `score`, `rejected`).

        Texts scoring below the threshold, such as mixed-language texts and unknown scripts, are rejected. Null texts
        and texts without letters are undetermined, score 0 and are rejected. Ties go to the language that sorts first.
        """
        embeddings_bc = SparkSession.active().sparkContext.broadcast(self.embeddings)
        languages = np.array(self.languages, object)
        weights = self.weights
        threshold = self.threshold

        @arrow_udf("struct<language: string, score: double, rejected: boolean>")
        def identify(texts: pa.Array) -> pa.Array:
            logits = np.zeros((len(texts), len(languages)))
            has_letters = np.zeros(len(texts), bool)
            for i, subwords in enumerate(map(_hash_subwords, iter_text_bytes(texts))):
                logits[i], has_letters[i] = (
                    _mean_embedding(embeddings_bc.value, subwords) @ weights,
                    len(subwords) > 0,
                )
            scores = probabilities(logits).max(-1) * has_letters
            predictions = pa.array(
                np.where(has_letters, languages[logits.argmax(-1)], UNDETERMINED),
                pa.string(),
            )
            is_rejected = ~has_letters | (scores < threshold)
            return pa.StructArray.from_arrays(
                [predictions, scores, is_rejected], ["language", "score", "rejected"]
            )

        return identify(text)
