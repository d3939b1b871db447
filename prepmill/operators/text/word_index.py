"""Encode text as padded sequences of word ids, using a supplied vocabulary ordered by descending frequency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, array_prepend, array_remove, col, size

from prepmill.functions.arrays import take_last, pad_array
from prepmill.functions.text import tokenize_words
from prepmill.operators.lookups import ListLookup
from prepmill.sources.tables import local_table

PAD_ID = 0
START_ID = 1
UNKNOWN_ID = 2
FIRST_WORD_ID = 4
_RESERVED = ((START_ID, "<START>"), (UNKNOWN_ID, "<UNK>"), (3, "<UNUSED>"))


class WordIndex:
    """A vocabulary built from a table (`position`, `entry`). Encoding only uses word ids in [`min_id`, `limit`)."""

    def __init__(self, words: DataFrame, limit: int = 10_000, min_id: int = 0):
        self._words = words.selectExpr(
            f"int(position) + {FIRST_WORD_ID} AS id", "entry"
        )
        self._used = col("id").between(min_id, limit - 1)

    def encode(
        self, df: DataFrame, text: Column, length: int, drop_unknown: bool = False
    ) -> DataFrame:
        """Add `ids` (the start id and word ids, left-truncated or right-padded) and their original `length`."""
        lookup = ListLookup(self._words.where(self._used).select("entry", "id"))
        ids = array_remove("ids", UNKNOWN_ID) if drop_unknown else col("ids")
        rows = lookup.apply(df, tokenize_words(text), "ids", UNKNOWN_ID).withColumn(
            "ids", array_prepend(ids, START_ID)
        )
        return rows.withColumns(
            {
                "length": size("ids"),
                "ids": pad_array(take_last(col("ids"), length), length, PAD_ID),
            }
        )

    def decode(self, df: DataFrame, ids: Column, output: str) -> DataFrame:
        """Decode `ids` into space-separated words, dropping padding. Ids missing from the index become '?'."""
        words = self._words.union(
            local_table(df.sparkSession, _RESERVED, "id int, entry string")
        )
        rows = ListLookup(words).apply(df, array_remove(ids, PAD_ID), output, "?")
        return rows.withColumn(output, array_join(output, " "))
