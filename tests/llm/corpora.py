"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from prepmill.sources.tables import local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_NAMES = (
    "key",
    "_key",
    "finding",
    "id",
    "label",
    "line",
    "shape",
    "root",
    "lane",
    "value",
    "owner",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "\n\n",
    "x",
    "Two WORDS",
    "12 34 !!",
    "ÉCOLE İstanbul ΟΔΟΣ ǅ e\u0301 \u0301 🙂🙂 世界\u00a0\u3000 \u2003x\x00\x1c\x85 y",
    "it's they'LL  <|endoftext|> 'd\r\n  trailing   ",
]


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (doc_id, text[, lang[, source]]) tuples, with extra columns to test name collisions."""
    rows = [(*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows]
    return local_table(spark, rows, DOCUMENT_SCHEMA).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_NAMES)
    )


def collect_column_by_doc_id(df: DataFrame, column) -> list:
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
