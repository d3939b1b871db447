"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk belongs to size class k if it fills more than 1/(k+1) and at most 1/k of a sequence, and a sequence of that
class holds exactly k chunks. Placement needs no search for free space, so documents are hash-partitioned into shards
(the `lane` column). Each shard is packed independently in a single pass, with one open sequence per class.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prepmill.functions.columns import named
from prepmill.llm.documents import DocumentColumns, iter_text_bytes, iter_binary_blocks
from prepmill.llm.token_ids import ID_BYTES, Encoder, pack_ids
from prepmill.operators.sizing import shuffle_partition_count

MIXED_SIZE_CLASS = 0

_PLACEMENT_SCHEMA = "doc_tokens long, start long, length long, ids binary, size_class int, sequence_id long, offset long"
_CHUNKS_PER_BATCH = 256
_BLOCK_BYTES = 4 << 20


class _Piece(NamedTuple):
    doc_id: object
    doc_tokens: int
    start: int
    length: int
    ids: memoryview

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        """Split the chunk into a head of at most `length` tokens and the remainder."""
        length = min(length, self.length)
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        # Copy the head so that buffering it in an open sequence does not keep a long document in memory.
        return (
            _Piece(
                self.doc_id,
                self.doc_tokens,
                self.start,
                length,
                memoryview(bytes(head)),
            ),
            _Piece(
                self.doc_id,
                self.doc_tokens,
                self.start + length,
                self.length - length,
                tail,
            ),
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of at most `capacity` tokens.

    Standard harmonic packing produces about 25% padding. To reduce this, a document that would leave more than the
    fraction `slack` of its slot empty is split to fill a slot of the next class exactly, and the same rule is applied
    to the remainder; `slack=1` only splits documents longer than a sequence. Chunks too short for any of the `classes`
    size classes, and chunks left in open sequences at the end of a shard, are packed consecutively into sequences of
    class `MIXED_SIZE_CLASS`.
    """

    capacity: int = 2048
    classes: int = 12
    slack: float = 0.01
    documents_per_lane: int = 1024
    fields: DocumentColumns = DocumentColumns()

    def __post_init__(self):
        if (
            min(self.capacity, self.classes, self.documents_per_lane) < 1
            or not 0 <= self.slack <= 1
        ):
            raise ValueError(
                "capacity, classes and documents_per_lane must be positive, and slack from 0 to 1"
            )

    def pack(self, docs_df: DataFrame, encode: Encoder, eos_id: int) -> DataFrame:
        """Tokenize and pack documents, returning one row per chunk.

        The output columns are `doc_id`, `doc_tokens`, `start`, `length`, `ids`, `size_class`, `sequence_id`, `offset`.

        `encode` converts each UTF-8 text to packed token ids, and `eos_id` is appended; null or empty text yields only
        `eos_id`. Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
        The result is independent of input partitioning. Sequence ids are unique but not necessarily contiguous.
        """
        texts_df = docs_df.select(
            named(self.fields.id).alias("doc_id"), named(self.fields.text).alias("text")
        )
        num_shards = max(1, -(-texts_df.count() // self.documents_per_lane))
        schema = StructType(
            [texts_df.schema["doc_id"], *StructType.fromDDL(_PLACEMENT_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)
        eos = pack_ids([eos_id])

        def encode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            ids = (
                tokens + eos
                for block in iter_binary_blocks(batch["text"], _BLOCK_BYTES)
                for tokens in iter_text_bytes(encode(block))
            )
            return zip(batch["lane"].to_pylist(), batch["doc_id"].to_pylist(), ids)

        def to_chunk(doc_id: object, ids: bytes) -> _Piece:
            return _Piece(
                doc_id, len(ids) // ID_BYTES, 0, len(ids) // ID_BYTES, memoryview(ids)
            )

        def assign_sequences(documents: Iterable[tuple]) -> Iterator[tuple]:
            for shard, rows in groupby(documents, itemgetter(0)):
                for seq_idx, (size_class, chunks) in enumerate(
                    self._fill(to_chunk(*row[1:]) for row in rows)
                ):
                    offset = 0
                    for chunk in chunks:
                        # Pass plain bytes, because Arrow never releases a memoryview it has converted.
                        yield *chunk._replace(
                            ids=bytes(chunk.ids)
                        ), size_class, seq_idx * num_shards + shard, offset
                        offset += chunk.length

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(
                assign_sequences(chain.from_iterable(map(encode_batch, batches))),
                _CHUNKS_PER_BATCH,
            ):
                yield pa.record_batch(list(zip(*rows)), arrow_schema)

        sharded_df = texts_df.withColumn(
            "lane", pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
        )
        sharded_df = sharded_df.repartitionById(
            min(num_shards, shuffle_partition_count(docs_df.sparkSession)), "lane"
        )
        return sharded_df.sortWithinPartitions("lane", "doc_id", "text").mapInArrow(
            pack_partition, schema
        )

    def sequences(self, chunks_df: DataFrame, pad_id: int) -> DataFrame:
        """Assemble packed chunks into sequences: `sequence_id`, chunk `starts`, and `ids` padded to `capacity`."""
        sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
        grouped_df = chunks_df.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
        ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
        padded_ids = call_function(
            "rpad", ids, lit(self.capacity * ID_BYTES), lit(pack_ids([pad_id]))
        )
        return grouped_df.select(
            "sequence_id", col("parts.offset").alias("starts"), padded_ids.alias("ids")
        )

    def _cut_to_slots(self, remainder: _Piece) -> Iterator[_Piece]:
        while remainder.length:
            size_class = self.capacity // remainder.length
            within_slack = size_class > 0 and remainder.length >= (1 - self.slack) * (
                self.capacity // size_class
            )
            skip_split = within_slack or size_class > self.classes
            chunk, remainder = remainder.cut(
                remainder.length
                if skip_split
                else max(1, self.capacity // (size_class + 1))
            )
            yield chunk

    def _fill(self, documents: Iterable[_Piece]) -> Iterator[tuple[int, list[_Piece]]]:
        """Pack one shard, yielding (size class, chunks) for each sequence."""
        open_sequences, mixed_chunks, free_capacity = (
            defaultdict(list),
            [],
            self.capacity,
        )

        def pack_mixed(remainder: _Piece) -> Iterator[tuple[int, list[_Piece]]]:
            nonlocal mixed_chunks, free_capacity
            while remainder.length:
                if (
                    remainder.length > free_capacity
                    and free_capacity <= self.slack * self.capacity
                ):
                    yield MIXED_SIZE_CLASS, mixed_chunks
                    mixed_chunks, free_capacity = [], self.capacity
                chunk, remainder = remainder.cut(free_capacity)
                mixed_chunks.append(chunk)
                free_capacity -= chunk.length

        for chunk in chain.from_iterable(map(self._cut_to_slots, documents)):
            size_class = self.capacity // chunk.length
            if size_class > self.classes:
                yield from pack_mixed(chunk)
                continue
            open_sequences[size_class].append(chunk)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)
        for chunk in chain.from_iterable(open_sequences.values()):
            yield from pack_mixed(chunk)
        if mixed_chunks:
            yield MIXED_SIZE_CLASS, mixed_chunks
