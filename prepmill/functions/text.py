"""Text tokenization and normalization. "Whitespace" always refers to the Unicode White_Space property."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    collate,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

WHITE_SPACE = r"\p{IsWhite_Space}"
# Python also treats the four ASCII separator control characters as whitespace; Unicode does not.
_WHITE_SPACE_CHARACTERS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def strip(text: Column) -> Column:
    return btrim(text, lit(_WHITE_SPACE_CHARACTERS))


def collapse_whitespace(text: Column) -> Column:
    """Trim the text and replace consecutive whitespace with a single space."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def lower_case(text: Column) -> Column:
    """Lowercase the text using Unicode rules, regardless of the system locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def words(text: Column) -> Column:
    """Split the text on whitespace."""
    return matches(text, f"[^{WHITE_SPACE}]+")


def tokenize_words(text: Column) -> Column:
    """Extract lowercase alphabetic tokens. Null input yields an empty array."""
    return matches(F.lower(coalesce(text, lit(""))), r"\p{L}+")


def tokenize_reversibly(text: Column) -> Column:
    """Split into alphanumeric and non-alphanumeric tokens, omitting single spaces that decoding can restore."""
    return matches(strip(text), r"[\p{L}\p{N}]+| ?+[^\p{L}\p{N}]+")


def tokenize_for_bleu(text: Column) -> Column:
    """Tokenize for BLEU. Symbols become separate tokens, as does punctuation unless it is between digits."""
    text = regexp_replace(text, r"(\P{Nd})(\p{P})", "$1 $2 ")
    text = regexp_replace(text, r"(\p{P})(\P{Nd})", " $1 $2")
    return words(regexp_replace(text, r"(\p{S})", " $1 "))


def answer_tokens(text: Column) -> Column:
    """Tokenize an answer for scoring, after lowercasing and removing ASCII punctuation and English articles."""
    normalized = regexp_replace(F.lower(text), r"\p{Punct}", "")
    return words(
        regexp_replace(
            normalized, r"(\A|[^\p{L}\p{N}])(?:a|an|the)(?![\p{L}\p{N}])", "$1 "
        )
    )


def fold_text(text: str, lower: bool, keep_accents: bool = False) -> str:
    """Apply NFKD and drop combining marks unless `keep_accents`, then lowercase (locale-independent) if `lower`."""
    if not (keep_accents or text.isascii()):
        text = unicodedata.normalize("NFKD", text)
        for mark in filter(unicodedata.combining, set(text)):
            text = text.replace(mark, "")
    return text.lower() if lower else text


def normalize(
    text: Column,
    lower: bool = False,
    keep_accents: bool = False,
    keep_space: bool = False,
) -> Column:
    """Collapse whitespace, replace doubled backticks or apostrophes with a double quote, and strip accents."""

    @arrow_udf("string")
    def fold(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and fold_text(value, lower, keep_accents)
                for value in texts.to_pylist()
            ],
            pa.string(),
        )

    return fold(
        regexp_replace(text if keep_space else collapse_whitespace(text), "``|''", '"')
    )
