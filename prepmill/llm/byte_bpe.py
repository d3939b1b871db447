"""Byte-level BPE that applies merges across a corpus in training order instead of word by word.

Each task concatenates the distinct words in a block of documents into linked lists of symbols. An inverted index maps
each mergeable pair to its positions. Merges are applied in rank order, each at all of its positions at once, and only
the two pairs adjacent to a merged position are reindexed. Documents are never shuffled.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from prepmill.functions.columns import named
from prepmill.kernels.lists import (
    join_binary,
    list_lengths,
    lengths_to_offsets,
    rank_in_run,
    run_start_mask,
    to_binary,
    to_bytes,
)
from prepmill.llm.documents import DocumentColumns, iter_binary_blocks
from prepmill.llm.token_ids import ID_BYTES, ID_TYPE
from prepmill.sources import files

# Pre-tokenization pattern: contractions, runs of letters, digits or symbols with their leading space, and whitespace.
# Merges never cross these word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the leading UTF-8 bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_NONE = -1
_BLOCK_BYTES = 8 << 20


class _MergeTable(NamedTuple):
    """BPE lookup tables: tokens in rank order, single-byte ranks, and the resulting rank of each mergeable pair."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> Self:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = {
            ranks[token[:split_idx]] * len(tokens) + ranks[token[split_idx:]]: rank
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        }
        byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merged_ranks = np.array([*merges.values(), _NONE], np.int32)
        return cls(
            pa.array(tokens, pa.binary()),
            byte_ranks,
            pd.Index(list(merges), np.int64),
            merged_ranks,
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merged[
            self.pairs.get_indexer(left.astype(np.int64) * len(self.tokens) + right)
        ]


class _MergeState:
    """Words as doubly linked lists of symbols, with an inverted index from merge rank to pair positions."""

    def __init__(self, merges: _MergeTable, words: pa.Array):
        data, lengths = to_bytes(words)
        self._merges = merges
        self._offsets = lengths_to_offsets(lengths)
        self._symbols = merges.byte_ranks[data]
        positions = np.arange(len(data), dtype=np.int32)
        self._previous = positions - 1
        self._next = positions + 1
        self._previous[self._offsets[:-1]] = self._next[self._offsets[1:] - 1] = _NONE
        self._pair_rank = np.full(len(data), _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._index(positions)

    def run(self) -> pa.Array:
        """Apply all merges and return the packed token ids of each word."""
        while self._due:
            self._merge(heapq.heappop(self._due))
        token_positions = np.flatnonzero(self._symbols != _NONE)
        ids = self._symbols[token_positions].astype(ID_TYPE)
        return to_binary(
            ids.view(np.uint8),
            np.diff(np.searchsorted(token_positions, self._offsets)) * ID_BYTES,
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Earlier postings for them become stale and are skipped on merge."""
        self._pair_rank[positions] = _NONE
        positions = positions[self._next[positions] != _NONE]
        ranks = self._merges.rank_of(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        self._pair_rank[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._postings:
                heapq.heappush(self._due, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int) -> None:
        left_pos = np.concatenate(self._postings.pop(rank))
        left_pos = np.sort(left_pos[self._pair_rank[left_pos] == rank])
        if not len(left_pos):
            return
        overlaps = self._next[left_pos[:-1]] == left_pos[1:]
        if overlaps.any():
            # Overlapping pairs, as in "aaaa", merge left to right, so keep every other pair.
            left_pos = left_pos[rank_in_run(np.append(True, ~overlaps)) % 2 == 0]
        right_pos = self._next[left_pos]
        self._symbols[left_pos] = rank
        self._symbols[right_pos] = self._pair_rank[right_pos] = _NONE
        self._next[left_pos] = next_pos = self._next[right_pos]
        self._previous[next_pos[next_pos != _NONE]] = left_pos[next_pos != _NONE]
        prev_pos = self._previous[left_pos]
        prev_pos[1:][prev_pos[1:] == left_pos[:-1]] = _NONE
        self._index(np.concatenate([prev_pos[prev_pos != _NONE], left_pos]))


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space, which is always a `WORD_PATTERN` boundary.

    Returns the parts and the number of parts per text.
    """
    data, lengths = to_bytes(texts)
    offsets = lengths_to_offsets(lengths)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, np.diff(boundaries)), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _encode(merges: _MergeTable, texts: pa.Array) -> pa.Array:
    parts, parts_per_text = _split_at_spaces(texts)
    parts = parts.dictionary_encode()
    split = regex.compile(WORD_PATTERN).findall
    words_by_part = (
        split(part.decode(errors="replace"))
        for part in parts.dictionary.to_numpy(zero_copy_only=False)
    )
    words_by_part = pa.array(
        words_by_part, pa.list_(pa.string()), size=len(parts.dictionary)
    )
    words = words_by_part.flatten().dictionary_encode()
    word_ids = _MergeState(merges, words.dictionary).run()
    part_ids = join_binary(word_ids.take(words.indices), list_lengths(words_by_part))
    return join_binary(part_ids.take(parts.indices), parts_per_text)


def _decode(merges: _MergeTable, packed: pa.Array) -> pa.Array:
    data, lengths = to_bytes(packed)
    return join_binary(merges.tokens.take(data.view(ID_TYPE)), lengths // ID_BYTES)


class BytePairCodec:
    """Encodes each row's text as packed token ids and decodes them back to bytes.

    `tokens` is a trained BPE vocabulary in rank order, including all 256 single bytes. Encoding a word is equivalent to
    repeatedly merging its lowest-ranked pair, leftmost first on ties. Special tokens are treated as ordinary text.
    """

    def __init__(self, spark: SparkSession, tokens: Sequence[bytes]):
        self._shared = spark.sparkContext.broadcast(tuple(_MergeTable.of(tokens)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line. Ranks must be contiguous from 0."""
        lines = map(
            bytes.split, filter(None, files.read_bytes(spark, path).splitlines())
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(spark, [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode(self, text: Column, block_bytes: int = _BLOCK_BYTES) -> Column:
        """Encode the full text as packed token ids. Null or empty text produces empty bytes.

        Merges are applied to `block_bytes` of text at a time, which bounds memory usage without affecting the ids.
        """
        return self._by_block(_encode, text, block_bytes)

    def decode(self, packed: Column) -> Column:
        """Decode packed token ids to bytes. Null produces empty bytes; an out-of-vocabulary id raises an error."""
        return self._by_block(_decode, packed, 1 << 20)

    def round_trip(
        self, docs_df: DataFrame, fields: DocumentColumns = DocumentColumns()
    ) -> DataFrame:
        """Encode and decode each row, returning `doc_id`, packed `ids` and `decoded` bytes. Other columns are ignored.

        Encoding and decoding share one Python worker, which yields each block as soon as it is processed.
        """
        merges_bc = self._shared
        df = docs_df.select(
            named(fields.id).alias("doc_id"), named(fields.text).alias("text")
        )

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merges = _MergeTable(*merges_bc.value)
            for batch in batches:
                doc_ids = batch["doc_id"]
                for block in iter_binary_blocks(batch["text"], _BLOCK_BYTES):
                    ids = _encode(merges, block)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[: len(ids)],
                            "ids": ids,
                            "decoded": _decode(merges, ids),
                        }
                    )
                    doc_ids = doc_ids[len(ids) :]

        return df.mapInArrow(
            encode_and_decode,
            f"{df.drop('text').schema.toDDL()}, ids binary, decoded binary",
        )

    def _by_block(
        self,
        func: Callable[[_MergeTable, pa.Array], pa.Array],
        column: Column,
        block_bytes: int,
    ) -> Column:
        merges_bc = self._shared

        @arrow_udf("binary")
        def convert(values: pa.Array) -> pa.Array:
            blocks = [
                func(_MergeTable(*merges_bc.value), block)
                for block in iter_binary_blocks(values, block_bytes)
            ]
            return pa.chunked_array(blocks, pa.binary()).combine_chunks()

        return convert(column)
