import math
import re
from collections import Counter

import pytest

from prepmill.llm import queries
from prepmill.llm.documents import DocumentColumns
from prepmill.llm.line_templates import TemplateTree
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    create_documents_from_texts,
    collect_column_by_doc_id,
)
from tests.support import group_by_key, records


def template_tokens(line: str) -> tuple:
    tokens = re.findall(r"\S+", line, re.ASCII)
    masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
    return tuple(masked if "".join(masked).strip("<*>") else tokens)


def reference_dropped_lines(texts: dict[int, str | None]) -> dict[int, list[int]]:
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    lines = [
        (doc_id, line_idx, template_tokens(line))
        for doc_id in texts
        for line_idx, line in enumerate(lines_by_doc[doc_id])
    ]
    lines, templates = [line for line in lines if line[2]], {}
    for leaf in group_by_key(
        {line[2] for line in lines}, lambda tokens: (len(tokens), tokens[:3])
    ).values():
        token_counts = Counter(
            pos_token for tokens in leaf for pos_token in enumerate(tokens)
        )
        for tokens in leaf:
            sorted_counts = sorted(
                (
                    token_counts[pos_token]
                    for pos_token in enumerate(tokens)
                    if pos_token[0] >= 3
                ),
                reverse=True,
            )
            min_count = (
                sorted_counts[math.ceil(len(sorted_counts) * 3 / 5) - 1]
                if sorted_counts
                else 0
            )
            templates[tokens] = tuple(
                token if token_counts[pos, token] >= min_count else "<*>"
                for pos, token in enumerate(tokens)
            )
    docs_by_template = {
        template: {line[0] for line in template_lines}
        for template, template_lines in group_by_key(
            lines, lambda x: templates[x[2]]
        ).items()
    }
    long_template_doc_sets = {
        frozenset(doc_ids)
        for template, doc_ids in docs_by_template.items()
        if len(" ".join(template).replace("<*>", "*")) > 50
    }
    dropped = {doc_id: [] for doc_id in texts}
    for doc_id, line_idx, tokens in lines:
        doc_ids = docs_by_template[templates[tokens]]
        if (len(doc_ids) >= 3 or doc_ids in long_template_doc_sets) and doc_id != min(
            doc_ids
        ):
            dropped[doc_id].append(line_idx)
    return dropped


def test_query_matches_reference_implementation(spark, data):
    texts = {row.doc_id: row.text for row in data.rows("documents")}
    expected = reference_dropped_lines(texts)
    rows = records(queries.drop_boilerplate_lines(spark, data.path))
    assert {row.doc_id: row.dropped_lines for row in rows} == expected
    assert 0 < sum(map(bool, expected.values())) < len(texts)
    for row in rows:
        retained_lines = (
            line
            for line_idx, line in enumerate((texts[row.doc_id] or "").split("\n"))
            if line_idx not in row.dropped_lines
        )
        assert row.text == (texts[row.doc_id] and "\n".join(retained_lines))


def test_masks_variable_fields_and_preserves_prose(spark, either_size):
    names = ["ann", "bob", "ann", "cyd"]
    footers = [
        f"This post was written by {name} in {random_text(n, 1)} on {n} May"
        for n, name in enumerate(names)
    ]
    bodies = [f"It was a {random_text(n, 6)}" for n in range(4)]
    texts = [
        f"{body}\n\nPage {n}  of\t9\n{footer}"
        for n, (body, footer) in enumerate(zip(bodies, footers))
    ]
    infrequent_line = "said by only two"
    repetitive_text = "\n".join(["a chorus sung often"] * 5)
    docs = create_documents_from_texts(
        spark, [*texts, infrequent_line, infrequent_line, repetitive_text]
    ).repartition(3)
    templates = {
        row.template: row.documents
        for row in records(TemplateTree().mine(docs).templates)
    }
    assert templates == {
        "Page <*> of <*>": 4,
        "This post was written by <*> in <*> on <*> May": 4,
    }
    cleaned = collect_column_by_doc_id(TemplateTree().drop_recurring(docs), "text")
    assert cleaned == [
        texts[0],
        *(f"{body}\n" for body in bodies[1:]),
        infrequent_line,
        infrequent_line,
        repetitive_text,
    ]


def test_deduplicates_long_lines_shared_by_two_documents(spark, either_size):
    passages = [
        random_text("passage", 74),
        " ".join("a" * 51),
        random_text("sentence", 14),
        "世界" * 30,
    ]
    texts = [
        f"{random_text((n, copy), 60)}\n{passage}"
        for n, passage in enumerate(passages)
        for copy in range(2)
    ]
    repetitive_text = "\n".join([random_text("refrain", 60)] * 2)
    docs = create_documents_from_texts(spark, [*texts, repetitive_text])
    templates = {
        row.template: row.documents
        for row in records(TemplateTree().mine(docs).templates)
    }
    assert templates == dict.fromkeys(passages, 2)
    assert collect_column_by_doc_id(
        TemplateTree().drop_recurring(docs), "dropped_lines"
    ) == [[], [1]] * 4 + [[]]


def test_deduplicates_short_lines_in_two_documents_only_if_they_share_a_long_line(
    spark,
):
    shared_text = f"A heading\n{random_text('body', 60)}\nThe end"
    docs = create_documents_from_texts(
        spark,
        [
            shared_text,
            f"{shared_text}\nThank you",
            f"{random_text('other', 60)}\nThank you",
        ],
    )
    assert collect_column_by_doc_id(
        TemplateTree().drop_recurring(docs), "dropped_lines"
    ) == [[], [0, 1, 2], []]
    assert collect_column_by_doc_id(
        TemplateTree(min_documents_long=3).drop_recurring(docs), "dropped_lines"
    ) == [[], [], []]


def test_handles_edge_case_rows_and_preserves_input_columns(spark):
    long_text = "\n".join(
        line for n in range(5000) for line in ("buy now", random_text(n, 8))
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(20, "thrice in one row")] * 3]
    rows += [(None, "buy now"), (21, "buy  now\r"), (21, long_text)]
    docs = create_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "the id", "text": "body"}
    )
    result = TemplateTree(fields=DocumentColumns("the id", "body")).drop_recurring(
        docs, keep_first=False
    )
    assert result.columns == [*docs.columns, "dropped_lines"]
    actual = records(result)
    expected = [
        *rows[:-3],
        (None, ""),
        (21, ""),
        (21, long_text.replace("buy now\n", "")),
    ]
    assert Counter((row["the id"], row.body) for row in actual) == Counter(expected)
    assert all(row[name] == name for row in actual for name in CONFLICTING_NAMES)


def test_empty_table(spark):
    assert (
        TemplateTree().drop_recurring(create_documents_from_texts(spark, [])).collect()
        == []
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        TemplateTree(min_documents=1)
    with pytest.raises(ValueError):
        TemplateTree(min_documents_long=1)
