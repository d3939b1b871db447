"""Question answering metrics that score predicted answers against gold answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    lit,
    size,
    transform,
    try_divide,
)

from prepmill.functions.arrays import multiset_intersection_size
from prepmill.functions.columns import literal, evaluate_once
from prepmill.functions.text import answer_tokens
from prepmill.operators.ordering import running_totals
from prepmill.workspace import materialize

METRICS = ("exact_match", "f1")
_TOLERANCE = 1e-6


def score_answers(
    questions: DataFrame, prediction: Column, gold_answers: Column
) -> DataFrame:
    """Add `answerable` and the `v1` and `v2` structs with the best `exact_match` and `f1` over the gold answers.

    `v1` scores answerable questions, and a missing prediction scores 0. `v2` scores questions with a prediction, and
    expects an empty answer if there is no non-empty gold answer. Each struct is null where it does not apply.
    """
    predicted_tokens = col("_given")
    gold_tokens = col("_wanted")
    df = questions.withColumn("_given", evaluate_once(answer_tokens(prediction)))
    df = df.withColumn("_wanted", evaluate_once(transform(gold_answers, answer_tokens)))

    def f1(gold: Column) -> Column:
        return try_divide(
            2 * multiset_intersection_size(predicted_tokens, gold),
            size(predicted_tokens) + size(gold),
        )

    df = df.withColumn(
        "_f1", evaluate_once(coalesce(array_max(transform(gold_tokens, f1)), lit(0.0)))
    )
    has_gold = "exists(_wanted, gold -> size(gold) > 0)"
    exact_match = "double(nvl(array_contains(_wanted, _given), false))"
    return df.selectExpr(
        "* EXCEPT (_given, _wanted, _f1)",
        "size(_wanted) > 0 AS answerable",
        f"if(size(_wanted) > 0, ({exact_match} AS exact_match, _f1 AS f1), NULL) AS v1",
        f"""CASE WHEN size(_given) > 0 THEN ({exact_match} AS exact_match, _f1 AS f1)
            WHEN size(_given) = 0 THEN (double(NOT {has_gold}) AS exact_match, double(NOT {has_gold}) AS f1) END AS v2""",
    )


def summarize_answer_scores(scored_df: DataFrame) -> DataFrame:
    """Return the number of scored questions and their mean scores for each `version`."""
    summary_exprs = (
        f"('{v}' AS version, count({v}) AS n_questions, avg({v}.exact_match) AS exact_match, avg({v}.f1) AS f1)"
        for v in ("v1", "v2")
    )
    return scored_df.selectExpr(
        f"array({', '.join(summary_exprs)}) AS versions"
    ).selectExpr("inline(versions)")


def find_best_thresholds(
    scored_df: DataFrame, key: str, prediction: str, no_answer_probability: str
) -> DataFrame:
    """Return the best `v2` score for each `metric` and the no-answer probability above which to abstain to reach it.

    The sweep starts by abstaining on every question, then answers them in order of no-answer probability. The
    threshold is the first point at which the cumulative score reaches its maximum.
    """
    gains_df = scored_df.where("v2 IS NOT NULL").selectExpr(
        f"{key} AS key",
        f"{no_answer_probability} AS probability",
        "answerable",
        *(
            f"if(answerable, v2.{m}, -double({prediction} != '')) AS {m}"
            for m in METRICS
        ),
    )
    cumulative_df = running_totals(
        materialize(gains_df), ["probability", "key"], {m: col(m) for m in METRICS}
    )
    cumulative_df = cumulative_df.selectExpr(
        "key",
        "probability",
        "answerable",
        *(f"{m}_before + {m} AS {m}" for m in METRICS),
    )
    max_gains = cumulative_df.selectExpr(
        *(f"greatest(max({m}), 0D)" for m in METRICS)
    ).collect()[0]

    def build_metric_expr(metric: str, max_gain: float) -> str:
        threshold = (
            f"min(if({metric} >= {literal(max_gain - _TOLERANCE)}, probability, NULL))"
            if max_gain > _TOLERANCE
            else "0D"
        )
        score = f"try_divide(100 * (count_if(NOT answerable) + {literal(max_gain)}), count(*))"
        return f"('{metric}' AS metric, count(*) AS n, {score} AS best_score, {threshold} AS threshold)"

    return cumulative_df.selectExpr(
        f"array({', '.join(map(build_metric_expr, METRICS, max_gains))}) AS metrics"
    ).selectExpr("inline(metrics)")
