"""Extractive QA post-processing: decode start and end logits into ranked answers.

For each question, every decoder returns the n-best `texts`, their `probabilities` (with the no-answer probability
last), the `null_margin` (no-answer score minus best span score), and the `answer`: the best text, or '' if the margin
exceeds the null threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    col,
    collect_list,
    expr,
    get,
    inline_outer,
    isnotnull,
    sort_array,
    struct,
    when,
)

from prepmill.functions.arrays import top_k_indices, softmax
from prepmill.functions.columns import evaluate_once
from prepmill.operators.text.wordpieces import WordPieces


@dataclass(frozen=True)
class AnswerOptions:
    """Decoding options. The top `n_best` starts and ends are paired into spans of at most `max_length` positions."""

    n_best: int = 20
    max_length: int = 30
    null_threshold: float = 0.0


def _with_candidate_spans(df: DataFrame, options: AnswerOptions) -> DataFrame:
    """Add `null_score` (from position 0) and candidate `spans` (cost, first, last), where cost is the negated score."""
    for side in ("start", "end"):
        df = df.withColumn(
            f"{side}s",
            evaluate_once(top_k_indices(col(f"{side}_logits"), options.n_best)),
        )
    spans_sql = f"""flatten(transform(array_remove(starts, 0), first -> transform(
        array_intersect(ends, sequence(first, first + {options.max_length - 1})),
        last -> (-double(start_logits[first]) - end_logits[last] AS cost, first AS first, last AS last))))"""
    return df.selectExpr(
        "*",
        "double(start_logits[0]) + end_logits[0] AS null_score",
        f"{spans_sql} AS spans",
    )


def _rank_answers(df: DataFrame, options: AnswerOptions) -> DataFrame:
    """Return the deduplicated n-best answers from the sorted `spans` and their texts in `worded`."""
    df = df.withColumn("texts", F.slice(array_distinct("worded"), 1, options.n_best))
    scores = expr(
        "transform(texts, text -> -spans[int(array_position(worded, text)) - 1].cost)"
    )
    margin = expr("null_score + get(spans, 0).cost")
    return df.select(
        "question_id",
        when(margin <= options.null_threshold, get("texts", 0))
        .otherwise("")
        .alias("answer"),
        "texts",
        softmax(array_append(scores, col("null_score"))).alias("probabilities"),
        margin.alias("null_margin"),
    )


def answers_from_words(
    questions: DataFrame, options: AnswerOptions = AnswerOptions()
) -> DataFrame:
    """Decode answers from word-level logits.

    Questions are dropped unless `start_logits` and `end_logits` each hold a no-answer entry followed by one per word.
    """
    valid_df = questions.where(
        "size(start_logits) = size(words) + 1 AND size(end_logits) = size(words) + 1"
    )
    sorted_spans = evaluate_once(sort_array("spans")).alias("spans")
    spans_df = _with_candidate_spans(valid_df, options).select(
        "question_id", "words", "null_score", sorted_spans
    )
    span_texts_sql = "transform(spans, span -> array_join(slice(words, span.first, span.last - span.first + 1), ' '))"
    return _rank_answers(
        spans_df.withColumn("worded", evaluate_once(expr(span_texts_sql))), options
    )


def with_source_text(
    windows: DataFrame, tokenizer: WordPieces, first: Column, last: Column
) -> DataFrame:
    """Map the labelled or predicted token span `first` to `last` back to the context. Windows must include `words`.

    `piece_text` is the detokenized span, `words` is replaced by the words it overlaps, and `text` is the exact source
    substring, with its original case and accents. If alignment fails, `text` falls back to all of `words`.
    """
    first_word, last_word = (
        col("word_nos")[position - col("window_offset")] for position in (first, last)
    )
    span_words = array_join(
        F.slice("words", first_word + 1, last_word - first_word + 1), " "
    )
    df = windows.withColumns(
        {
            "_span": F.slice("input_ids", first + 1, last - first + 1),
            "words": span_words,
        }
    )
    tokenized = array_join(tokenizer.tokens(col("words")), " ")
    df = df.withColumns(
        {"piece_text": tokenizer.spelt(col("_span")), "_tokenized": tokenized}
    )

    def count_non_space(text_sql: str) -> str:
        return f"length(replace({text_sql}, ' '))"

    df = df.selectExpr(
        "*",
        "array_compact(transform(split(words, ''), (character, at) -> if(character = ' ', NULL, at + 1))) AS _places",
        f"{count_non_space('left(_tokenized, instr(_tokenized, piece_text) - 1)')} AS _before",
    )
    start_char = "get(_places, _before)"
    end_char = f"get(_places, _before + {count_non_space('piece_text')} - 1)"
    is_aligned = f"piece_text != '' AND contains(_tokenized, piece_text) AND {count_non_space('_tokenized')} = size(_places)"
    text = expr(
        f"if({is_aligned}, substring(words, {start_char}, {end_char} - {start_char} + 1), words)"
    )
    return df.withColumn("text", text).drop("_span", "_tokenized", "_places", "_before")


def _answers_across_windows(
    windows: DataFrame, tokenizer: WordPieces, options: AnswerOptions
) -> DataFrame:
    """Aggregate each window's `null_score` and `spans` by question and rank the answers."""
    valid_spans_sql = """filter(spans, span -> get(max_context, span.first - window_offset)
        AND span.last - window_offset < size(word_nos))"""
    spans_df = with_source_text(
        windows.select("*", inline_outer(expr(valid_spans_sql))),
        tokenizer,
        col("first"),
        col("last"),
    )
    span = when(isnotnull("cost"), struct("cost", "window_no", "first", "last", "text"))
    merged_df = spans_df.groupBy("question_id").agg(
        sort_array(collect_list(span)).alias("spans"),
        F.min("null_score").alias("null_score"),
    )
    return _rank_answers(merged_df.withColumn("worded", col("spans.text")), options)


def answers_from_windows(
    windows: DataFrame, tokenizer: WordPieces, options: AnswerOptions = AnswerOptions()
) -> DataFrame:
    """Decode answers from windows that have `words` and token-level `start_logits` and `end_logits`.

    A span must lie within its window and start at a max-context token; its text is taken from the source.
    Spans are ranked across all of a question's windows, and the no-answer score is the minimum over those windows.
    """
    return _answers_across_windows(
        _with_candidate_spans(windows, options), tokenizer, options
    )


def answers_from_beams(
    windows: DataFrame, tokenizer: WordPieces, options: AnswerOptions = AnswerOptions()
) -> DataFrame:
    """Decode answers like `answers_from_windows`, but from beam search output: a `null_score` and a `beams` array.

    Each beam is a start candidate (`position`, `score`, `ends`), and each of its ends has a `position` and a `score`.
    """
    spans_sql = f"""flatten(transform(beams, beam -> transform(
        filter(beam.ends, stop -> stop.position - beam.position BETWEEN 0 AND {options.max_length - 1}),
        stop -> (-double(beam.score) - stop.score AS cost, beam.position AS first, stop.position AS last))))"""
    return _answers_across_windows(
        windows.withColumn("spans", expr(spans_sql)), tokenizer, options
    )
