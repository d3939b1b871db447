"""Line alignment, length sorting and length-bucketed batching for parallel corpora."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, size

from prepmill.functions.buckets import bucketize
from prepmill.functions.columns import literal
from prepmill.functions.text import words
from prepmill.operators.lookups import join_lookup
from prepmill.operators.ordering import number_rows, rank_within_groups, running_totals
from prepmill.workspace import materialize

_CORPUS = ["split", "corpus"]


class Alignment:
    """Pairs the k-th line of one `side` of a corpus with the k-th line of another, ordered by `line_id`.

    A corpus whose sides have different line counts cannot be aligned reliably and produces no pairs.
    """

    def __init__(self, lines: DataFrame, left: str, right: str, value: str = "line"):
        self._left, self._right = left, right
        df = lines.where(col("side").isin(left, right))
        df = df.select(
            *_CORPUS,
            (col("side") == right).alias("is_right"),
            "line_id",
            col(value).alias("value"),
        )
        self._lines = number_rows(df, [*_CORPUS, "is_right", "line_id"]).rows
        agg_exprs = (
            "min(position) AS first",
            "count_if(NOT is_right) AS n_left",
            "count_if(is_right) AS n_right",
        )
        self._corpora = materialize(
            self._lines.groupBy(_CORPUS).agg(*map(expr, agg_exprs))
        )

    def mismatched(self) -> DataFrame:
        """Return the corpora whose sides have different line counts, with both counts."""
        counts = (f"n_left AS {self._left}_lines", f"n_right AS {self._right}_lines")
        return self._corpora.where("n_left != n_right").selectExpr(*_CORPUS, *counts)

    def pairs(self, numbered: bool = False) -> DataFrame:
        """Return aligned pairs with the left `line_id` and a column per side. `numbered` adds a per-split `pair_no`."""
        corpora = self._corpora.where("n_left = n_right")
        if numbered:
            corpora = materialize(
                running_totals(corpora, ["corpus"], {"pairs": col("n_left")}, ["split"])
            )
        left_df = join_lookup(
            self._lines.where("NOT is_right"), corpora, _CORPUS, "inner"
        ).selectExpr(
            *_CORPUS,
            "line_id",
            *(["pairs_before + position - first AS pair_no"] if numbered else []),
            f"value AS {self._left}",
            "position + n_left AS position",
        )
        right_df = self._lines.where("is_right").selectExpr(
            "position", f"value AS {self._right}"
        )
        return left_df.join(right_df, "position").drop("position")


def length_boundaries(
    max_length: int, min_boundary: int = 8, growth_percent: int = 10
) -> list[int]:
    """Return bucket boundaries below `max_length`, growing by `growth_percent` and by at least 1 per step."""
    boundaries = [min_boundary]
    while boundaries[-1] < max_length:
        boundaries.append(
            boundaries[-1] + max(boundaries[-1] * growth_percent // 100, 1)
        )
    return boundaries[:-1]


def batch_by_length(
    pairs: DataFrame, token_budget: int = 2048, max_length: int = 256
) -> DataFrame:
    """Batch pairs (`line_id` and the `source` and `target` lengths) by length, dropping any over `max_length`.

    Each `bucket` is batched in line order, with a batch size that fits its maximum length within the token budget.
    `padded_source` and `padded_target` are the maximum lengths in each batch.
    """
    if token_budget <= max_length:
        raise ValueError("the token budget must exceed the maximum length")
    boundaries = length_boundaries(max_length)
    batch_sizes = literal(
        [token_budget // limit for limit in (*boundaries, max_length + 1)]
    )
    lengths = pairs.select(
        "line_id", "source", "target", greatest("source", "target").alias("length")
    )
    lengths = materialize(lengths.where(col("length") <= max_length))
    ranked_df = rank_within_groups(
        lengths.withColumn("bucket", bucketize("length", boundaries)),
        ["bucket"],
        ["line_id"],
    )
    batches = ranked_df.withColumn(
        "batch_no", expr(f"position div {batch_sizes}[bucket]")
    )
    padded_lengths = (
        F.max(side)
        .over(Window.partitionBy("bucket", "batch_no"))
        .alias(f"padded_{side}")
        for side in ("source", "target")
    )
    return batches.select("line_id", "length", "bucket", "batch_no", *padded_lengths)


def order_by_length(lines: DataFrame) -> DataFrame:
    """Return each line's `n_words`, `sorted_position` (longest first) and `input_position` for restoring the order."""
    word_counts = materialize(
        lines.select("line_id", size(words(col("line"))).alias("n_words"))
    )
    numbered_df = number_rows(word_counts, ["line_id"], "input_position").rows
    return number_rows(
        numbered_df, [desc("n_words"), "line_id"], "sorted_position"
    ).rows
