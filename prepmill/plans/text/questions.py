"""Question-answering data preparation, answer extraction and evaluation."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from prepmill.functions.text import collapse_whitespace
from prepmill.operators.metrics.answers import (
    summarize_answer_scores,
    find_best_thresholds,
    score_answers,
)
from prepmill.operators.sizing import repartition_if_small
from prepmill.operators.text.answers import (
    AnswerOptions,
    answers_from_words,
    with_source_text,
)
from prepmill.operators.text.questions import (
    WindowOptions,
    answer_windows,
    list_questions,
    locate_answers,
    read_articles,
)
from prepmill.operators.text.wordpieces import WordPieces
from prepmill.plans.inputs import load_word_pieces
from prepmill.sources import files
from prepmill.sources.records import write_shuffled
from prepmill.workspace import materialize, scratch_path, snapshot


def write_answer_windows(
    articles: DataFrame,
    tokenizer: WordPieces,
    output_dir: str,
    options: WindowOptions = WindowOptions(),
    num_shards: int | None = None,
) -> DataFrame:
    """Write sliding-window features for all valid questions, with a `unique_id` per window, and a metadata file."""
    examples = locate_answers(list_questions(articles)).where("dropped IS NULL")
    unique_id = concat_ws("/", "question_id", "window_no")
    windows = snapshot(
        answer_windows(examples, tokenizer, options).withColumn("unique_id", unique_id)
    )
    window_count = write_shuffled(
        windows,
        f"{output_dir}/windows",
        windows.columns,
        ["question_id", "window_no"],
        num_shards,
    )
    files.write_json(
        articles.sparkSession,
        f"{output_dir}/metadata.json",
        {"windows": window_count, **asdict(options)},
    )
    return windows


def write_best_answers(
    articles: DataFrame, output_dir: str, options: AnswerOptions = AnswerOptions()
) -> DataFrame:
    """Write each question's answer, n-best list and no-answer score margin as one JSON line in `output_dir`."""
    answers = materialize(answers_from_words(list_questions(articles), options))
    answers.write.json(output_dir, ignoreNullFields=False)
    return answers


def _load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_articles(spark, f"{data_dir}/qa_articles.parquet"))


def _grade_submitted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_answers(
        list_questions(_load_articles(spark, data_dir)),
        col("submitted"),
        col("answers.text"),
    )


def qa_examples_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per valid question, with a word-level answer span.

    Dropped questions are reported with a reason.
    """
    answer_spans = locate_answers(list_questions(_load_articles(spark, data_dir)))
    columns = [
        "question_id",
        "article_id",
        "question",
        "n_words",
        "answer",
        "start_word",
        "end_word",
    ]
    examples = materialize(answer_spans.select(*columns, "dropped"))
    examples.where("dropped IS NOT NULL").select("question_id", "dropped").write.json(
        scratch_path(spark, "dropped-questions")
    )
    return examples.where("dropped IS NULL").select(columns)


def qa_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each question and its context as overlapping 384-token windows labeled with answer positions."""
    windows = write_answer_windows(
        _load_articles(spark, data_dir),
        load_word_pieces(spark, data_dir),
        scratch_path(spark, "windows"),
    )
    return windows.drop("input_mask", "window_offset", "word_nos", "unique_id")


def qa_span_source_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each labeled token span back to the original context text and check whether it matches the answer."""
    tokenizer = load_word_pieces(spark, data_dir)
    examples = locate_answers(list_questions(_load_articles(spark, data_dir))).where(
        "dropped IS NULL"
    )
    examples = examples.withColumn("expected", collapse_whitespace(col("answer")))
    start = col("start_position")
    end = col("end_position")
    labeled_windows = answer_windows(
        examples, tokenizer, keep=["words", "expected"]
    ).where(start.between(1, end))
    spans = with_source_text(labeled_windows, tokenizer, start, end)
    return spans.selectExpr(
        "question_id",
        "window_no",
        "piece_text",
        "words",
        "text",
        "text = expected AS recovered",
    )


def qa_best_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored logits into ranked answer texts."""
    return write_best_answers(
        _load_articles(spark, data_dir), scratch_path(spark, "answers")
    )


def qa_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact match and F1 for the submitted answers, with and without unanswerable questions."""
    return summarize_answer_scores(_grade_submitted_answers(spark, data_dir))


def qa_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal no-answer probability thresholds for the submitted answers."""
    return find_best_thresholds(
        _grade_submitted_answers(spark, data_dir),
        "question_id",
        "submitted",
        "no_answer_prob",
    )
