import os
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from prepmill.llm import queries
from prepmill.llm.harmonic_packing import MIXED_SIZE_CLASS, HarmonicPacker
from prepmill.llm.token_ids import load_tokenizer, pack_ids, unpack_ids, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    create_documents_from_texts,
)
from tests.support import assert_same_rows, group_by_key, records


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_contiguous(chunks, start_col: str) -> int:
    chunks = sorted(chunks, key=lambda chunk: chunk[start_col])
    ends = list(accumulate(chunk.length for chunk in chunks))
    assert [chunk[start_col] for chunk in chunks] == [0, *ends[:-1]]
    return ends[-1]


def assert_valid_packing(chunks, texts: dict) -> float:
    """Assert each token is in exactly one chunk and each sequence fits its size class. Return the padding ratio."""
    by_document = group_by_key(chunks, lambda c: c.doc_id)
    by_sequence = group_by_key(chunks, lambda c: c.sequence_id)
    assert by_document.keys() == texts.keys()
    for doc_id, token_ids in zip(
        texts, reference_token_ids(queries.PACKING_TOKENIZER_FILE, list(texts.values()))
    ):
        assert assert_contiguous(by_document[doc_id], "start") == len(token_ids) + 1
        for chunk in by_document[doc_id]:
            assert chunk.doc_tokens == len(token_ids) + 1
            assert chunk.ids_crc32 == zlib.crc32(
                pack_ids([*token_ids, 1][chunk.start : chunk.start + chunk.length])
            )
    for sequence_chunks in by_sequence.values():
        assert assert_contiguous(sequence_chunks, "offset") <= 2048
        assert all(
            c.size_class == MIXED_SIZE_CLASS
            or c.size_class == len(sequence_chunks) == 2048 // c.length
            for c in sequence_chunks
        )
    return 1 - sum(chunk.length for chunk in chunks) / (2048 * len(by_sequence))


@pytest.fixture
def byte_ids():
    return lambda texts: pa.array([pack_ids(list(text)) for text in texts.to_pylist()])


def test_query_packs_each_token_once_with_low_padding(spark, data, tmp_path):
    texts = [
        *(row.text for row in data.rows("documents")),
        *EDGE_CASE_TEXTS,
        random_text(0, 20_000),
    ]
    create_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        assert_valid_packing(
            records(queries.packed_chunks(spark, str(tmp_path))), dict(enumerate(texts))
        )
        < 0.01
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(spark, name):
    encode = load_tokenizer(spark, vocabulary_path(name))
    for texts in (
        [""],
        EDGE_CASE_TEXTS[1:],
        [*EDGE_CASE_TEXTS[1:], "a ~ b~c", random_text(0, 900)],
    ):
        assert encode(pa.array(texts, pa.binary())).to_pylist() == list(
            map(pack_ids, reference_token_ids(name, texts))
        )


def test_packs_unsplit_documents_by_size_class(spark, byte_ids):
    packer = HarmonicPacker(capacity=12, classes=3, slack=1)
    docs = create_documents_from_texts(
        spark, ["aaaa", "bbbbbbb", "ccc", "ddddd", "eee", "f", "ggg", "hhhh"]
    )
    chunks_df = packer.pack(docs, byte_ids, ord("."))
    sequences_df = packer.sequences(chunks_df, ord("_")).orderBy("sequence_id")
    rows = sequences_df.select(unpack_ids(col("ids")), "starts").collect()
    assert [(bytes(token_ids), starts) for token_ids, starts in rows] == [
        (b"bbbbbbb.____", [0]),
        (b"aaaa.ddddd._", [0, 5]),
        (b"ccc.eee.ggg.", [0, 4, 8]),
        (b"f.hhhh._____", [0, 2]),
    ]


def test_packing_is_partition_independent_and_preserves_duplicates(
    spark, setting, byte_ids
):
    rows = [
        *((n, random_text(n, n % 30)) for n in range(300)),
        *[(7, "again")] * 3,
        (None, "no id"),
    ]
    docs = create_documents_df(spark, rows)
    packer = HarmonicPacker(capacity=64, documents_per_lane=50)
    chunks = records(packer.pack(docs.coalesce(1), byte_ids, 0))
    assert sum(chunk.length for chunk in chunks) == sum(
        len(text) + 1 for _, text in rows
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert_same_rows(packer.pack(docs.repartition(5), byte_ids, 0), chunks)


def test_empty_table(spark, byte_ids):
    assert (
        HarmonicPacker()
        .pack(create_documents_from_texts(spark, []), byte_ids, 0)
        .collect()
        == []
    )
