"""Tokenization and packing of token ids into the training file format: little-endian unsigned 32-bit integers."""

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from prepmill.kernels.lists import (
    apply_in_chunks,
    list_lengths,
    numbers,
    to_binary,
    to_bytes,
    to_lists,
)
from prepmill.sources import files

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Maps a binary array of UTF-8 texts to the packed token ids of each text.
Encoder = Callable[[pa.Array], pa.Array]

# A worker stops caching new words once its cache of words and token ids reaches this size.
_MAX_CACHE_BYTES = 32 << 20
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_SPACING_PROBE = " It's  a\tprobe ,\n\n12 3 \r\n\x0b\x0c \u0301e . . end "


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def count_ids(packed: Column) -> Column:
    return (octet_length(packed) / ID_BYTES).cast("bigint")


def unpack_ids(packed: Column) -> Column:
    """Unpack token ids into an array of longs. Null input returns an empty array."""

    @arrow_udf("array<bigint>")
    def unpack(values: pa.Array) -> pa.Array:
        data, lengths = to_bytes(values)
        return to_lists(data.view(ID_TYPE).astype(np.int64), lengths // ID_BYTES)

    return unpack(packed)


def vocabulary_path(name: str) -> str:
    """Return the URI of a file in the local directory set by the `TOKENIZER_DIR` environment variable."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[bytes]) -> pa.Array:
    # Spark allocates one core per task, so disable the tokenizer's own multithreading.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoded = (
        tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        for text in texts
    )
    return pa.array([pack_ids(encoding.ids) for (encoding,) in encoded], pa.binary())


def _encode_words(
    tokenizer: Tokenizer, words: Sequence[bytes], separator_id: int
) -> pa.Array:
    """Tokenize words in one call by joining them with a separator and splitting the resulting ids on it.

    Falls back to one call per word if the separator count does not match, e.g. when a word contains the separator.
    """
    ids = to_bytes(
        _encode_texts(tokenizer, [f" {_SEPARATOR} ".encode().join([*words, b""])])
    )[0].view(ID_TYPE)
    word_ends = np.flatnonzero(ids == separator_id)
    if len(word_ends) != len(words):
        return _encode_texts(tokenizer, words)
    return to_binary(
        np.delete(ids, word_ends).view(np.uint8),
        (np.diff(word_ends, prepend=-1) - 1) * ID_BYTES,
    )


def load_tokenizer(spark: SparkSession, path: str) -> Encoder:
    """Load a `tokenizers` file and return an encoder for use in Spark tasks. No special tokens are added.

    If the tokenizer treats whitespace only as a word delimiter, a text's ids are the concatenated ids of its words.
    Each worker then caches ids per word, which saves about 90% of the tokenization work.
    """
    tokenizer = Tokenizer.from_buffer(files.read_bytes(spark, path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probes = (_SEPARATOR, _SPACING_PROBE, *_SPACING_PROBE.split())
    separator_ids, text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in probes
    )
    broadcast_state = spark.sparkContext.broadcast((tokenizer, []))

    def encode_full_text(texts: pa.Array) -> pa.Array:
        return _encode_texts(broadcast_state.value[0], texts.to_pylist())

    def encode_by_word(texts: pa.Array) -> pa.Array:
        tokenizer, cache_batches = broadcast_state.value
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        # Look up cached words in the batch's dictionary, rather than the reverse, to keep the hash table small.
        cache = pa.Table.from_batches(cache_batches, _CACHE_SCHEMA)
        hit_indices = pc.index_in(cache["word"], words.dictionary)
        cached_ids = cache["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words.dictionary)), hit_indices)
        new_words = words.dictionary.take(miss_indices)
        new_ids = apply_in_chunks(
            lambda chunk: _encode_words(tokenizer, numbers(chunk), *separator_ids),
            _WORDS_PER_CALL,
            new_words,
        )
        if cache.nbytes < _MAX_CACHE_BYTES:
            cache_batches.append(pa.record_batch([new_words, new_ids], _CACHE_SCHEMA))
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )
        return pc.binary_join(
            to_lists(ids.take(words.indices), list_lengths(word_lists)), b""
        )

    return (
        encode_by_word
        if len(separator_ids) == 1 and text_ids == sum(word_ids, [])
        else encode_full_text
    )
