"""Shared helpers for corpus operators: document keys, joining annotations onto documents, and stratified sampling."""

from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, lit, struct, xxhash64

from prepmill.functions.columns import named
from prepmill.functions.draws import uniform
from prepmill.kernels.lists import numbers, lengths_to_offsets, run_start_mask
from prepmill.operators.lookups import broadcast_if_small
from prepmill.workspace import materialize


class DocumentColumns(NamedTuple):
    """Names of the document id and text columns."""

    id: str = "doc_id"
    text: str = "text"

    def key(self) -> Column:
        """Return the document key as a struct (`id`, `digest`).

        Duplicate rows share a key. Different texts get different keys even if their ids are equal or null.
        """
        return struct(
            named(self.id).alias("id"), xxhash64(named(self.text)).alias("digest")
        )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = "_" + name
    return name


def annotate(
    docs_df: DataFrame,
    fields: DocumentColumns,
    annotations_df: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join annotations onto documents and add or replace the columns that `derive` computes from them.

    `annotations_df` has two columns: a unique document key and a value. `derive` receives null for unmatched documents.
    Texts are shuffled only if the annotations are too large to broadcast and the texts are needed downstream.
    """
    join_key = unique_column_name(docs_df, "key")
    value_col = unique_column_name(docs_df, "finding")
    annotations_df = broadcast_if_small(
        materialize(annotations_df.toDF(join_key, value_col))
    )
    # Precompute the key: in the join condition, it would shuffle the texts and rehash them on every sort comparison.
    joined_df = docs_df.withColumn(join_key, fields.key()).join(
        annotations_df, join_key, "left"
    )
    return joined_df.withColumns(dict(derive(col(value_col)))).drop(join_key, value_col)


def iter_binary_blocks(values: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    """Yield a string or binary array as binary slices of about `block_bytes`.

    Values are never split, and nulls become empty bytes.
    """
    lengths = numbers(pc.binary_length(values).fill_null(0))
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(lengths)[:-1] // block_bytes)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end].cast(pa.large_binary()).fill_null(b"")
        # Arrow's pool would otherwise retain the block's memory for the worker's lifetime, even across stages.
        pa.default_memory_pool().release_unused()


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the UTF-8 bytes of each text (empty for nulls) without copying the whole column at once."""
    return chain.from_iterable(
        block.to_numpy(zero_copy_only=False)
        for block in iter_binary_blocks(texts, 1 << 20)
    )


class LabelledSample(NamedTuple):
    """Sampled rows (`text`, `label`) and the label counts before sampling."""

    rows: DataFrame
    label_counts: dict


def sample_by_label(
    docs_df: DataFrame,
    labels_df: DataFrame,
    fields: DocumentColumns,
    size: int,
    seed: int,
) -> LabelledSample:
    """Sample at most `size` full, non-empty texts, roughly balanced by label. `labels_df` has columns id and label.

    Ids are sampled first, so texts outside the sample are never shuffled. Null ids and labels are ignored.
    """
    labels_df = labels_df.toDF("id", "label").dropna()
    counts = dict(labels_df.groupBy("label").count().limit(size + 1).collect())
    if len(counts) > size:
        raise ValueError(
            f"a sample of {size} rows cannot cover more than {size} labels"
        )
    label_count = (
        create_map(*map(lit, chain.from_iterable(counts.items())))[col("label")]
        if counts
        else lit(0)
    )
    sort_key = uniform(seed, "labelled sample", "id") * label_count
    sampled_ids_df = (
        labels_df.where(sort_key < size).orderBy(sort_key, "id", "label").limit(size)
    )
    texts_df = docs_df.select(
        named(fields.id).alias("id"), named(fields.text).alias("text")
    ).where(col("text") != "")
    sample_df = (
        texts_df.join(broadcast(sampled_ids_df), "id")
        .groupBy("id")
        .agg(F.min(struct("text", "label")).alias("row"))
    )
    return LabelledSample(sample_df.select("row.*"), counts)
