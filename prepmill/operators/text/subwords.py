"""Reversible subword encoding: encode any text as vocabulary pieces and decode it back.

Tokens are escaped so that an underscore can mark their end: a backslash is doubled, an underscore becomes `\\u`, and a
character outside the alphabet becomes a backslash, its code point and a semicolon.
"""

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    explode,
    flatten,
    lit,
    replace,
    split,
    transform,
    when,
)

from prepmill.functions.text import tokenize_reversibly
from prepmill.kernels.words import expand_words, longest_matches
from prepmill.operators.lookups import ListLookup
from prepmill.operators.sizing import fits_broadcast
from prepmill.operators.text.lattices import cut_by_join
from prepmill.sources.lines import read_lines
from prepmill.workspace import materialize

RESERVED = ("<pad>", "<EOS>")
END_ID = 1
ESCAPE_CHARACTERS = "\\_u;0123456789"

_ESCAPE = re.compile(r"\\(u|\\|[0-9]+;)")
_TOKEN_CACHE_SIZE = 1 << 15
# Approximate memory use of the piece dictionary on each Python worker, as a multiple of the size of the piece rows.
_DICTIONARY_GROWTH = 4


def _escape(token: str, alphabet: frozenset[str]) -> str:
    escaped = token.replace("\\", "\\\\").replace("_", "\\u") + "_"
    if alphabet.issuperset(escaped):
        return escaped
    return "".join(c if c in alphabet else f"\\{ord(c)};" for c in escaped)


def escape_token(token: Column, alphabet: frozenset[str] | None = None) -> Column:
    """Escape a token. If `alphabet` is None, every character is treated as known."""
    backslashes_escaped = replace(token, lit("\\"), lit("\\\\"))
    escaped = concat(replace(backslashes_escaped, lit("_"), lit("\\u")), lit("_"))
    if alphabet is None:
        return escaped

    def escape_character(character: Column) -> Column:
        code_point = concat(lit("\\"), F.ascii(character).cast("string"), lit(";"))
        return when(
            lit("".join(sorted(alphabet))).contains(character), character
        ).otherwise(code_point)

    return array_join(transform(split(escaped, ""), escape_character), "")


def _decode_text(spelt: str) -> str:
    """Decode concatenated pieces into text, restoring the single space between consecutive word tokens."""

    def unescape(match: re.Match) -> str:
        return {"u": "_", "\\": "\\"}.get(match[1]) or chr(
            min(int(match[1][:-1]), 0x10FFFF)
        )

    tokens = [_ESCAPE.sub(unescape, token) for token in spelt.split("_") if token]
    spaced = (
        " " + b if a[:1].isalnum() and b[0].isalnum() else b
        for a, b in pairwise(["", *tokens])
    )
    return "".join(spaced)


class Subwords:
    """A vocabulary table (`piece_id`, `piece`) whose single-character pieces form the alphabet."""

    def __init__(self, pieces: DataFrame):
        self.pieces = pieces

    def save(self, path: str) -> None:
        """Write one piece per line in id order, single-quoted to keep leading and trailing spaces visible."""
        self.pieces.orderBy("piece_id").select(
            concat(lit("'"), "piece", lit("'"))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Subwords":
        unquoted = "substring(line, 2, length(line) - 2)"
        return cls(
            read_lines(spark, path).selectExpr(
                "int(line_id) AS piece_id", f"{unquoted} AS piece"
            )
        )

    @cached_property
    def _shared(self) -> Broadcast | None:
        """The broadcast piece-to-id mapping, or None if the vocabulary is too large to broadcast."""
        if not fits_broadcast(self.pieces, _DICTIONARY_GROWTH):
            return None
        table = self.pieces.toArrow().to_pydict()
        return self.pieces.sparkSession.sparkContext.broadcast(
            dict(zip(table["piece"], table["piece_id"]))
        )

    def encode(
        self, df: DataFrame, text: Column, output: str, add_eos: bool = True
    ) -> DataFrame:
        """Encode the stripped text as piece ids in the `output` column."""
        tokens = tokenize_reversibly(text)
        vocab = self._shared

        @arrow_udf("array<int>")
        def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids = vocab.value
            alphabet = frozenset(piece for piece in ids if len(piece) == 1)
            max_piece_len = max(map(len, ids))

            @lru_cache(_TOKEN_CACHE_SIZE)
            def encode_token(token: str) -> list[int]:
                return [
                    ids[piece]
                    for piece in longest_matches(
                        _escape(token, alphabet), ids, ids, max_piece_len
                    )
                ]

            return (
                expand_words(token_lists, encode_token, pa.int32())
                for token_lists in batches
            )

        encoded = (
            self._encode_by_join(df, tokens, output)
            if vocab is None
            else df.withColumn(output, segment(tokens))
        )
        return (
            encoded.withColumn(output, concat(output, array(lit(END_ID))))
            if add_eos
            else encoded
        )

    def _encode_by_join(self, df: DataFrame, tokens: Column, output: str) -> DataFrame:
        alphabet = frozenset(
            piece
            for (piece,) in self.pieces.where("length(piece) = 1")
            .select("piece")
            .collect()
        )
        distinct = df.select(explode(tokens).alias("written")).distinct()
        segmented = cut_by_join(
            distinct.withColumn("token", escape_token(col("written"), alphabet)),
            self.pieces,
        )
        ids = ListLookup(self.pieces.select("piece", "piece_id")).apply(
            segmented, col("cut"), "ids"
        )
        token_lookup = ListLookup(materialize(ids.select("written", "ids")))
        return token_lookup.apply(df, tokens, output).withColumn(
            output, flatten(output)
        )

    def decode(self, df: DataFrame, ids: Column, output: str) -> DataFrame:
        """Decode piece ids into text in the `output` column, skipping reserved and unknown ids."""

        @arrow_udf("string")
        def decode_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(_decode_text, texts.to_pylist()), pa.string())

        lookup = ListLookup(
            self.pieces.where(col("piece_id") >= len(RESERVED)).select(
                "piece_id", "piece"
            )
        )
        return lookup.apply(df, ids, output).withColumn(
            output, decode_batch(array_join(output, ""))
        )
