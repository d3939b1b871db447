"""BLEU and ROUGE metrics for scoring system outputs against target texts."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    lower,
    transform,
    when,
)

from prepmill.functions.arrays import ngrams, multiset_intersection_size
from prepmill.functions.columns import named, evaluate_once
from prepmill.functions.text import tokenize_for_bleu, words


def corpus_bleu(
    pairs: DataFrame,
    output: str,
    target: str,
    by: Sequence[str] = (),
    max_order: int = 4,
) -> DataFrame:
    """Compute cased and uncased corpus BLEU (0 to 100), along with the underlying n-gram counts.

    Uses exponential smoothing: the k-th order with no matches gets a match count of 1 / 2^k. Orders with no n-grams
    are excluded from the product. Matches are clipped per row, so only a few sums per group are shuffled.
    """
    tokenized_df = pairs.withColumn("cased", explode(array(lit(True), lit(False))))
    for name, text in {"_output": named(output), "_target": named(target)}.items():
        tokenized_df = tokenized_df.withColumn(
            name,
            evaluate_once(
                tokenize_for_bleu(when(col("cased"), text).otherwise(lower(text)))
            ),
        )
    output_tokens = col("_output")
    target_tokens = col("_target")
    orders = range(1, max_order + 1)
    ngram_pairs = array(
        *(array(ngrams(output_tokens, n), ngrams(target_tokens, n)) for n in orders)
    )
    matches_df = tokenized_df.withColumn(
        "_matches",
        evaluate_once(
            transform(
                ngram_pairs, lambda pair: multiset_intersection_size(pair[0], pair[1])
            )
        ),
    )
    totals_df = matches_df.groupBy(*by, "cased").agg(
        expr("sum(size(_output)) AS output_tokens"),
        expr("sum(size(_target)) AS target_tokens"),
        array(*(expr(f"sum(_matches[{n - 1}])") for n in orders)).alias("matches"),
        array(
            *(expr(f"sum(greatest(size(_output) - {n - 1}, 0))") for n in orders)
        ).alias("possible"),
    )
    log_precisions = """transform(matches, (m, at) -> CASE WHEN possible[at] = 0 THEN 0D
        WHEN m > 0 THEN ln(m / possible[at])
        ELSE -ln(possible[at]) - ln(2) * size(filter(slice(matches, 1, at + 1), earlier -> earlier = 0)) END)"""
    mean_log_precision = (
        f"aggregate({log_precisions}, 0D, (a, b) -> a + b) / {max_order}"
    )
    bleu = f"if(output_tokens = 0, 0, 100 * exp({mean_log_precision} + least(0, 1 - target_tokens / output_tokens)))"
    return totals_df.withColumn("bleu", expr(bleu))


def common_subsequence_length(left: Sequence[str], right: Sequence[str]) -> int:
    """Return the length of the longest common subsequence (LCS).

    Uses a bit-parallel algorithm with one bit per token of `left` (Hyyrö, 2004).
    """
    position_masks: dict[str, int] = {}
    for i, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        matches = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def rouge(
    pairs: DataFrame, output: str, target: str, by: Sequence[str] = (), n: int = 2
) -> DataFrame:
    """Compute ROUGE-`n` (F1 over distinct n-grams) and ROUGE-L (LCS-based F-score), averaged over the pairs."""

    @arrow_udf("int")
    def compute_lcs_lengths(outputs: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(common_subsequence_length, outputs.to_pylist(), targets.to_pylist()),
            pa.int32(),
        )

    tokenized_df = pairs.withColumn(
        "a", evaluate_once(words(named(output)))
    ).withColumn("b", evaluate_once(words(named(target))))
    ngram_sets = {
        f"{side}_grams": array_distinct(ngrams(col(side), n)) for side in "ab"
    }
    precision_recall_df = (
        tokenized_df.withColumn("common", compute_lcs_lengths("a", "b"))
        .withColumns(ngram_sets)
        .selectExpr(
            *by,
            "size(array_intersect(a_grams, b_grams)) / greatest(size(a_grams), 1) AS gram_p",
            "size(array_intersect(a_grams, b_grams)) / greatest(size(b_grams), 1) AS gram_r",
            "common / greatest(size(a), 1) AS p",
            "common / greatest(size(b), 1) AS r",
        )
    )
    beta_squared = "pow(p / (r + 1e-12), 2)"
    return precision_recall_df.groupBy(*by).agg(
        expr("count(*) AS n_pairs"),
        expr(f"avg(2 * gram_p * gram_r / (gram_p + gram_r + 1e-8)) AS rouge_{n}"),
        expr(
            f"avg((1 + {beta_squared}) * r * p / (r + {beta_squared} * p + 1e-12)) AS rouge_l"
        ),
    )
