"""Batch inference with a single model over every row of a DataFrame."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from prepmill.functions.arrays import argmax, top_k_indices, softmax
from prepmill.functions.columns import literal, quote
from prepmill.kernels.lists import matrix_to_lists, to_matrix
from prepmill.operators.models.stored import Model, TreeEnsemble


def assemble_features(model: Model) -> Column:
    """Assemble the model's feature columns into an array, in the order the model expects."""
    return expr(
        f"array({', '.join(f'double({quote(name)})' for name in model.features)})"
    )


def margins(model: Model, features: Column | None = None) -> Column:
    """Compute one margin per class.

    `features` is a numeric array or a string of unsigned bytes. By default, feature columns are selected by name.
    """

    @arrow_udf("array<double>")
    def score(rows: pa.Array) -> pa.Array:
        return matrix_to_lists(
            model.margins(to_matrix(rows, len(model.features)).astype(float))
        )

    return score(assemble_features(model) if features is None else features)


def class_name(model: Model, class_index: Column) -> Column:
    return expr(literal(model.classes))[class_index]


def predicted_class(model: Model, features: Column | None = None) -> Column:
    """Return the name of the class with the highest margin. Ties resolve to the first class."""
    return class_name(model, argmax(margins(model, features)))


def predict_with_leaves(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the `prediction`, the class `probabilities` and the leaf index for each tree (`leaves`)."""

    @arrow_udf("margins array<double>, leaves array<int>")
    def traverse_trees(rows: pa.Array) -> pa.Array:
        leaves = model.leaves(to_matrix(rows, len(model.features)))
        columns = [
            matrix_to_lists(model.margins_at(leaves)),
            matrix_to_lists(leaves.astype(np.int32)),
        ]
        return pa.StructArray.from_arrays(columns, ["margins", "leaves"])

    tree_output = col("_reached")
    output_columns = {
        "prediction": class_name(model, argmax(tree_output["margins"])),
        "probabilities": softmax(tree_output["margins"]),
        "leaves": tree_output["leaves"],
    }
    return (
        df.withColumn("_reached", traverse_trees(assemble_features(model)))
        .withColumns(output_columns)
        .drop("_reached")
    )


def top_classes(df: DataFrame, logits: str, k: int) -> DataFrame:
    """Explode a logits column into the top `k` classes, with 1-based `rank`, `class_no` and softmax `probability`."""
    scores = col(logits)
    ranked_df = df.withColumn("_probabilities", softmax(scores))
    ranked_df = ranked_df.select(
        "*", posexplode(top_k_indices(scores, k)).alias("rank", "class_no")
    )
    output_columns = {
        "rank": col("rank") + 1,
        "probability": expr("_probabilities[class_no]"),
    }
    return ranked_df.withColumns(output_columns).drop(logits, "_probabilities")
