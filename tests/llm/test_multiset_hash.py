import hashlib

import pytest
from pyspark.sql.functions import col, lit, when

from prepmill.llm.multiset_hash import MultisetHash
from prepmill.sources.tables import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    create_documents_from_texts,
    collect_column_by_doc_id,
)

HASHER = MultisetHash()
PARAGRAPHS = [random_text(n, 12) for n in range(5000)]


def plain_fingerprint(text: str | None) -> bytes:
    digests = [
        hashlib.shake_128(paragraph.encode()).digest(256)
        for paragraph in (text or "").split("\n")
        if paragraph
    ]
    lane_sums = (
        sum((digest[lane] | 1) - 256 * (digest[lane] > 127) for digest in digests)
        for lane in range(256)
    )
    return b"".join((total % 65536).to_bytes(2, "little") for total in lane_sums)


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "\n".join(PARAGRAPHS), "wraps around\n" * 3000, "x"]
    assert collect_column_by_doc_id(
        create_documents_from_texts(spark, texts), HASHER.of(col("text"))
    ) == list(map(plain_fingerprint, texts))


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = [
        "one\ntwo\nthree",
        "three\n\none\ntwo\n",
        "one\ntwo\nthree\nthree",
        "one two\nthree",
    ]
    fingerprints = collect_column_by_doc_id(
        create_documents_from_texts(spark, texts), HASHER.of(col("text"))
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(map(bytes, fingerprints))) == 3


def test_incremental_update_matches_full_recompute(spark):
    rows = [
        ("a\nb\nc", "d\na", "b", "a\na\nc\nd"),
        (None, "a", None, "a"),
        ("a\n" * 900, None, "a\n" * 900, ""),
    ]
    edits_df = local_table(
        spark, rows, "before string, inserted string, deleted string, after string"
    )
    stored = when(col("before").isNotNull(), HASHER.of(col("before")))
    updated = HASHER.edited(stored, col("inserted"), col("deleted"))
    assert [
        row[0] for row in edits_df.select(updated == HASHER.of(col("after"))).collect()
    ] == [True] * 3


def test_similarity_estimates_paragraph_jaccard_index(spark):
    texts = ["\n".join(PARAGRAPHS[offset : offset + 60]) for offset in (0, 6, 30, 60)]
    similarity = HASHER.likeness(
        HASHER.of(col("text")), lit(plain_fingerprint(texts[0]))
    )
    scores = collect_column_by_doc_id(
        create_documents_from_texts(spark, [*texts, None]), similarity
    )
    assert scores == pytest.approx([1, 54 / 66, 30 / 90, 0, 0], abs=0.1)
    assert scores[0] == 1


@pytest.mark.parametrize("lane_bits, distinct", [(16, 1), (32, 2), (64, 2)])
def test_wide_lanes_avoid_overflow_collisions(spark, lane_bits, distinct):
    docs = create_documents_from_texts(spark, ["a\n" * 2**15, "b\n" * 2**15])
    fingerprints = collect_column_by_doc_id(
        docs, MultisetHash(lane_bits=lane_bits).of(col("text"))
    )
    assert len(set(map(bytes, fingerprints))) == distinct


def test_wide_lanes_preserve_similarity_of_edited_repetitive_text(spark):
    hasher = MultisetHash(lane_bits=32)
    fingerprint = hasher.of(col("text"))
    similarity = hasher.likeness(
        fingerprint, hasher.edited(fingerprint, deleted=lit("a\n" * 2500))
    )
    assert collect_column_by_doc_id(
        create_documents_from_texts(spark, ["a\n" * 5000]), similarity
    ) == pytest.approx([2 / 3])


@pytest.mark.parametrize(
    "settings", [{"lanes": 0}, {"separator": ""}, {"lane_bits": 8}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="need lanes"):
        MultisetHash(**settings)


def test_empty_texts_and_tables(spark):
    similarity = HASHER.likeness(HASHER.of(col("text")), lit(None).cast("binary"))
    assert collect_column_by_doc_id(
        create_documents_from_texts(spark, [None, ""]), similarity
    ) == [1, 1]
    assert (
        collect_column_by_doc_id(create_documents_from_texts(spark, []), similarity)
        == []
    )
