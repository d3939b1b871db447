import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from prepmill.llm import queries
from prepmill.llm.compression_quality import CompressionClassifier
from prepmill.llm.documents import DocumentColumns, sample_by_label
from prepmill.llm.language_id import LanguageIdentifier
from prepmill.sources.tables import local_table, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    create_documents_from_texts,
    collect_column_by_doc_id,
)
from tests.support import assert_same_rows, index_by_key, records

# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"front": "aeibdlmn", "back": "aouktlrs"}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def relabelled(spark, data, tmp_path_factory) -> str:
    """Write repartitioned copies of the sample tables with wrong labels and languages on all held-out rows."""
    output_dir = tmp_path_factory.mktemp("relabelled")
    held_out = queries.is_held_out()
    for table, column, wrong_label in (
        ("documents", "lang", lit("xx")),
        ("labels", "quality", 1 - col("quality")),
    ):
        df = read_table(spark, data.path, table).withColumn(
            column, when(held_out, wrong_label).otherwise(col(column))
        )
        df.repartition(3).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


def test_sample_by_label_caps_size_and_favours_minority_class(spark):
    docs = create_documents_df(
        spark,
        [(n, f"text {n}", "rare" if n < 10 else "common") for n in range(2000)] * 2,
    )
    sample_df, label_counts = sample_by_label(
        docs, docs.select("doc_id", "lang").distinct(), DocumentColumns(), 50, seed=0
    )
    assert label_counts == {"rare": 10, "common": 1990}
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "rare": 10,
        "common": 40,
    }


def test_quality_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, data, relabelled
):
    predictions = index_by_key(
        records(queries.quality_scores(spark, data.path)), "doc_id"
    )
    texts = {row.doc_id: row.text for row in data.rows("documents")}
    assert predictions.keys() == texts.keys()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    holdout = [
        row
        for row in data.rows("labels")
        if is_held_out(row.doc_id) and row.quality is not None
    ]
    holdout = [
        (predictions[row.doc_id], row.quality) for row in holdout if texts[row.doc_id]
    ]
    assert mean(row.predicted for row, label in holdout if label) > 0.97
    assert mean(row.predicted for row, label in holdout if not label) < 0.2
    assert mean((row.score - label) ** 2 for row, label in holdout) < 0.03
    assert_same_rows(queries.quality_scores(spark, relabelled), predictions.values())


def test_quality_classifier_scores_full_text_and_handles_edge_cases(spark, tmp_path):
    good_alphabet, bad_alphabet = ALPHABETS.values()
    docs = create_documents_from_texts(
        spark,
        [
            *(
                random_text(n, 200, good_alphabet if n % 2 else bad_alphabet)
                for n in range(600)
            ),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = [
        *((n, n % 2) for n in range(602)),
        (1, 1),
        (None, 1),
        (603, None),
        (604, 7),
        (9999, 0),
    ]
    CompressionClassifier.fit(
        docs, local_table(spark, labels, "id long, label int")
    ).save(spark, str(tmp_path))
    model = CompressionClassifier.load(spark, str(tmp_path))
    texts = [
        None,
        "",
        random_text("a", 50, good_alphabet),
        random_text("b", 50, bad_alphabet),
        f"{random_text('c', 900, good_alphabet)} {random_text('d', 90_000, bad_alphabet)}",
    ]
    scores = collect_column_by_doc_id(
        create_documents_from_texts(spark, [*texts, *EDGE_CASE_TEXTS]),
        model.score(col("text")),
    )
    assert scores[:2] == [0, 0]
    assert scores[2] > 0.9 > 0.1 > max(scores[3:5])
    assert all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("labels, share", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, share
):
    docs = create_documents_from_texts(spark, ["some text", "more text"][: len(labels)])
    model = CompressionClassifier.fit(
        docs, local_table(spark, labels, "id long, label int")
    )
    assert collect_column_by_doc_id(
        create_documents_from_texts(spark, ["any text"]), model.score(col("text"))
    ) == [pytest.approx(share)]


def test_language_predictions_are_accurate_without_label_leakage(
    spark, data, relabelled
):
    predictions = records(queries.document_languages(spark, data.path))
    docs_by_id = index_by_key(data.rows("documents"), "doc_id")
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    assert all(
        (row.lang_pred == "und")
        == (not any(map(str.isalpha, docs_by_id[row.doc_id].text or "")))
        for row in predictions
    )
    holdout = [
        row
        for row in predictions
        if is_held_out(row.doc_id)
        and row.lang_pred != "und"
        and docs_by_id[row.doc_id].lang
    ]
    assert all(row.held_out for row in holdout)
    accuracy = mean(row.lang_pred == docs_by_id[row.doc_id].lang for row in holdout)
    assert accuracy > 0.97
    assert mean(row.score for row in holdout) == pytest.approx(accuracy, abs=0.03)
    assert mean(row.rejected for row in holdout) < 0.02
    assert_same_rows(queries.document_languages(spark, relabelled), predictions)


def test_rejects_unknown_languages_and_non_alphabetic_text(spark, tmp_path):
    rows = [
        (n, random_text(n, 40, alphabet), language)
        for n, (language, alphabet) in enumerate([*ALPHABETS.items()] * 100)
    ]
    rows += [
        *rows[:5],
        (None, "abc", "lost"),
        (900, None, "lost"),
        (901, "123", "lost"),
        (902, "abc", None),
    ]
    LanguageIdentifier.fit(create_documents_df(spark, rows)).save(spark, str(tmp_path))
    model = LanguageIdentifier.load(spark, str(tmp_path))
    assert model.languages == ["back", "front"]
    assert np.isfinite(model.embeddings).all()
    front_alphabet, back_alphabet = ALPHABETS.values()
    known_language_texts = [
        random_text("a", 5, front_alphabet).upper(),
        f"{random_text('b', 500, front_alphabet)} {random_text('c', 50_000, back_alphabet)}",
    ]
    texts = [
        *known_language_texts,
        random_text("d", 300, "абвгдежзик"),
        None,
        "",
        "12 + 3 🙂",
    ]
    predictions = collect_column_by_doc_id(
        create_documents_from_texts(spark, texts), model.identify(col("text"))
    )
    assert [row.language for row in predictions[:2]] == ["front", "back"]
    assert [row.rejected for row in predictions] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert [tuple(row[:2]) for row in predictions[3:]] == [("und", 0)] * 3


def test_language_identifier_handles_empty_training_set(spark):
    model = LanguageIdentifier.fit(create_documents_from_texts(spark, []))
    predictions = collect_column_by_doc_id(
        create_documents_from_texts(spark, ["words", "1"]), model.identify(col("text"))
    )
    assert [(row.language, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
