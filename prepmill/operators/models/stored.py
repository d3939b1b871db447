"""Models stored as rows of a repository table, and the scoring interface that custom models must implement."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prepmill.kernels.lists import lengths_to_offsets


class Model(Protocol):
    """Maps a matrix with one column per feature (NaN for null) to a matrix with one margin per class."""

    version: str
    features: Sequence[str]
    classes: Sequence[str]

    def margins(self, rows: np.ndarray) -> np.ndarray: ...


def try_call(func: Callable[[], Any]) -> Any:
    """Run user-supplied model code and return its result or exception. A `MemoryError` still fails the task."""
    try:
        return func()
    except MemoryError:
        raise
    except Exception as error:
        return error


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Compute the softmax along the last axis."""
    exp_margins = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=-1, keepdims=True)


class _ModelMetadata:
    def __init__(self, entry: Mapping[str, Any]):
        self.version = entry["version"]
        self.features = entry["features"]
        self.classes = entry["classes"]


class LinearModel(_ModelMetadata):
    """A linear classifier. Each class's margin is its bias plus the weighted sum of the features."""

    def __init__(self, entry: Mapping[str, Any]):
        super().__init__(entry)
        self.bias = np.array(entry["bias"], float)
        self.weights = (
            np.array(entry["weights"], float)
            .reshape(len(self.classes), len(self.features))
            .T.copy()
        )
        self._positions = {name: i for i, name in enumerate(self.features)}

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights + self.bias

    def classify_words(
        self, words: Sequence[str], word_presence: np.ndarray
    ) -> np.ndarray:
        """Return each text's class index for a bag-of-words model.

        `word_presence` is a binary matrix with one row per text and one column per entry of `words`.
        """
        known_indices = [i for i, word in enumerate(words) if word in self._positions]
        weights = self.weights[[self._positions[words[i]] for i in known_indices]]
        return (word_presence[:, known_indices] @ weights + self.bias).argmax(axis=1)


class TreeEnsemble(_ModelMetadata):
    """A tree ensemble classifier. Each class's margin is its bias plus the leaf values reached in its trees.

    Values less than or equal to a split's threshold go to the left child.
    """

    _CELLS_PER_STEP = 1 << 16

    def __init__(self, entry: Mapping[str, Any]):
        super().__init__(entry)
        trees = entry["trees"]
        sizes = np.array([len(tree["nodes"]) for tree in trees], int)
        nodes = [node for tree in trees for node in tree["nodes"]]

        def get_field(name: str, dtype: type) -> np.ndarray:
            return np.array([node[name] or 0 for node in nodes], dtype)

        self._bias = np.array(entry["bias"], float)
        self._roots = lengths_to_offsets(sizes)[:-1]
        self._votes = np.eye(len(self.classes))[[tree["class_no"] for tree in trees]]
        self._feature = get_field("feature", int)
        self._threshold = get_field("threshold", float)
        self._null_left = get_field("null_left", bool)
        self._value = get_field("leaf", float)
        self._is_leaf = np.array([node["feature"] is None for node in nodes], bool)
        self._max_depth = int(sizes.max(initial=0))
        # In `_next`, node i's right child is at index 2i and its left child at 2i + 1. Leaves point to themselves.
        children = np.stack(
            [get_field("right_no", int), get_field("left_no", int)]
        ) + np.repeat(self._roots, sizes)
        self._next = np.where(self._is_leaf, np.arange(len(nodes)), children).T.ravel()

    def _descend(self, rows: np.ndarray) -> np.ndarray:
        """Traverse all trees for all rows at once, one level at a time."""
        nodes = np.tile(self._roots, (len(rows), 1))
        for _ in range(self._max_depth + 1):
            if self._is_leaf[nodes].all():
                return nodes
            values = np.take_along_axis(rows, self._feature[nodes], axis=1)
            nodes = self._next[
                2 * nodes
                + (
                    (values <= self._threshold[nodes])
                    | (np.isnan(values) & self._null_left[nodes])
                )
            ]
        raise ValueError("a tree of the model has a cycle")

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the leaf reached for each row and tree, relative to that tree's root."""
        chunks = np.array_split(
            rows, 1 + len(rows) * len(self._roots) // self._CELLS_PER_STEP
        )
        return np.concatenate([self._descend(chunk) for chunk in chunks]) - self._roots

    def margins_at(self, leaves: np.ndarray) -> np.ndarray:
        return self._value[leaves + self._roots] @ self._votes + self._bias

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return self.margins_at(self.leaves(rows))


MODEL_KINDS = {"linear": LinearModel, "trees": TreeEnsemble}


def load_entry(entry: Mapping[str, Any]) -> Model:
    """Build a model from a repository row. This is the default model loader."""
    if entry["kind"] not in MODEL_KINDS:
        raise ValueError(f"{entry['name']} is a {entry['kind']}, not a model")
    return MODEL_KINDS[entry["kind"]](entry)


class ModelRepository:
    """A table of models and vocabularies, with one row per `name`."""

    def __init__(self, table: DataFrame):
        self.table = table

    def _entry(self, name: str) -> dict[str, Any]:
        rows = self.table.where(col("name") == name).take(1)
        if not rows:
            raise KeyError(f"the model repository has no {name}")
        return rows[0].asDict(recursive=True)

    def model(self, name: str) -> Model:
        return load_entry(self._entry(name))

    def vocabulary(self, name: str) -> list[str]:
        """Return a vocabulary's entries. Each entry's ID is its index in the list."""
        return self._entry(name)["entries"]

    def vocabulary_table(self, name: str) -> DataFrame:
        """Return a vocabulary as a DataFrame of (`position`, `entry`)."""
        return self.table.where(col("name") == name).selectExpr(
            "posexplode(entries) AS (position, entry)"
        )
