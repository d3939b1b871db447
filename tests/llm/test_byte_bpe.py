import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, struct

from prepmill.llm import byte_bpe, queries
from prepmill.llm.byte_bpe import WORD_PATTERN, BytePairCodec
from prepmill.llm.token_ids import pack_ids, unpack_ids, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    create_documents_from_texts,
    collect_column_by_doc_id,
)
from tests.support import assert_same_rows


def build_tiktoken_encoder(name: str):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(2)
    alphabets = [
        "ab",
        "an ",
        "=-. ",
        "01 ",
        " \n\t\u00a0\u2003\x1c\x85a'sé",
        "世界の🙂 пр",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 80)))
        for alphabet in alphabets
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        " " * 999,
        random_text(0, 60_000),
        " ".join(map(chr, range(0x800))),
    ]
    codec = BytePairCodec.load(spark, vocabulary_path(name))
    docs_df = create_documents_from_texts(spark, texts).coalesce(2)
    token_ids = codec.encode(col("text"), block_bytes=10_000)
    tiktoken_encode = build_tiktoken_encoder(name)
    actual = collect_column_by_doc_id(
        docs_df, struct(unpack_ids(token_ids), codec.decode(token_ids))
    )
    assert [row[0] for row in actual] == [tiktoken_encode(text or "") for text in texts]
    assert [row[1] for row in actual] == [(text or "").encode() for text in texts]


def test_merges_apply_in_rank_order_then_left_to_right(spark):
    codec = BytePairCodec(
        spark, [*(bytes([byte]) for byte in range(256)), b"bc", b"ab", b"aa", b"aaaa"]
    )
    actual = collect_column_by_doc_id(
        create_documents_from_texts(spark, ["abc", "aaaaaaa", "ab bc"]),
        unpack_ids(codec.encode(col("text"))),
    )
    assert actual == [[97, 256], [259, 258, 97], [257, 32, 256]]
    assert collect_column_by_doc_id(
        create_documents_from_texts(spark, [None, ""]),
        codec.decode(codec.encode(col("text"))),
    ) == [b"", b""]
    assert (
        collect_column_by_doc_id(
            create_documents_from_texts(spark, []), codec.encode(col("text"))
        )
        == []
    )


def test_round_trip_query_matches_reference_digests(spark, data, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_BLOCK_BYTES", 100_000)
    tiktoken_encode = build_tiktoken_encoder(queries.BYTE_RANKS_FILE)
    expected = []
    for row in data.rows("documents"):
        token_ids = tiktoken_encode(row.text or "")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(token_ids), (row.text or "").encode())
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, data.path), expected)
