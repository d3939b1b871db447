import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from prepmill.llm import queries
from prepmill.llm.secret_scan import redact, scan_secrets
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_from_texts,
    collect_column_by_doc_id,
)
from tests.support import get_executed_plan, records

# All credentials in this file are fake and used only for testing.
AWS_ACCESS_KEY = "AKIA" + "Q7ZX" * 4
HEX_SECRET = "9f3c0b7a" * 3
HIGH_ENTROPY_TOKEN = "q8ZrT2mX5vLk9NwB4yHc7Jd1"

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_query_matches_reference_regexes(spark, data, tmp_path):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "abc",
        "🙂",
        "\n",
        "AKIA",
    ]
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(
                [
                    *fragments,
                    AWS_ACCESS_KEY,
                    AWS_ACCESS_KEY[:-1],
                    HEX_SECRET,
                    HEX_SECRET[:-1],
                    "secret=",
                ],
                k=40,
            )
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"é token={HEX_SECRET} " * 5000,
        *(row.text for row in data.rows("documents")),
    ]
    create_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.secret_spans(spark, str(tmp_path))
    rows = records(result)
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        expected = reference_secret_spans(texts[row.doc_id])
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("opaque")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, *_ in REFERENCE_RULES
        )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_assignment_span_includes_key_and_value(spark, tmp_path):
    text = f'🙂\0\r\u2028e\u0301 Token = "{HEX_SECRET}" {AWS_ACCESS_KEY}'
    create_documents_from_texts(spark, [text]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        1,
        1,
        "assign:7:40,hex:16:40,access:42:62",
    )
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def test_owner_counts_distinguish_examples_from_live_secrets(spark, either_size):
    rows = [
        (
            n,
            f"lesson {n} uses {AWS_ACCESS_KEY} and {HIGH_ENTROPY_TOKEN[::-1]}",
            None,
            f"school {n}",
        )
        for n in range(5)
    ]
    rows += [
        (10 + n, f"file {n} has {HIGH_ENTROPY_TOKEN}", None, "shop") for n in range(5)
    ]
    rows += [(20 + n, f"mirrored {HEX_SECRET}", None, f"mirror {n}") for n in range(5)]
    rows += [
        (30, "password = changeme, see AbstractSingletonProxy2FactoryBean", None, None)
    ]
    secrets_by_doc = collect_column_by_doc_id(
        scan_secrets(create_documents_df(spark, rows), owner="source"), "secrets"
    )
    assert [
        [(s.kind, s.owners, s.repositories, s.verdict) for s in spans]
        for spans in secrets_by_doc[::5]
    ] == [
        [("access", 5, 5, "example")],
        [("opaque", 1, 5, "live")],
        [("hex", 5, 1, "shared")],
        [("assign", 1, 1, "placeholder")],
    ]


def test_handles_duplicate_rows_null_keys_and_column_name_collisions(spark):
    rows = [(1, HEX_SECRET, "tools", "ann")] * 3 + [
        (1, "clean", "tools", "ann"),
        (None, HEX_SECRET, "tools", None),
        (2, HEX_SECRET),
    ]
    docs = create_documents_df(spark, rows).withColumn("secrets", lit(0))
    result = scan_secrets(docs, owner="source", repository="lang")
    assert result.columns == docs.columns
    actual = records(result)
    assert sorted(
        [(s["owners"], s["repositories"]) for s in row.secrets] for row in actual
    ) == [[], *[[(2, 3)]] * 5]
    assert all(row[name] == name for row in actual for name in CONFLICTING_NAMES)


def test_redaction_merges_overlapping_spans_and_skips_examples(spark):
    texts = [
        f"🙂 token='x{HEX_SECRET}y.{HEX_SECRET}' é {HIGH_ENTROPY_TOKEN}",
        f"{HEX_SECRET} end",
        None,
        "",
        *(f"{n} {AWS_ACCESS_KEY}" for n in range(5)),
    ]
    docs = create_documents_df(
        spark, [(n, text, None, str(n)) for n, text in enumerate(texts)]
    )
    redacted = collect_column_by_doc_id(
        scan_secrets(docs, owner="source"), redact(col("text"), col("secrets"))
    )
    assert redacted == ["🙂 token='<SECRET>' é <SECRET>", "<SECRET> end", *texts[2:]]


def test_empty_table(spark):
    assert (
        scan_secrets(create_documents_from_texts(spark, []), owner="source").collect()
        == []
    )
