import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from prepmill.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_NAMES,
    create_documents_df,
    random_text,
    create_documents_from_texts,
)
from tests.llm.test_harmonic_packing import assert_valid_packing
from tests.support import records

ALPHABETS = {"front": "aeibdlmn", "back": "aouktlrs"}
FOOTER = "lime bead label dial"
PASSAGE = random_text("passage", 74, ALPHABETS["front"])
# Fake credential, used only for testing.
SECRET = "c0ffee42" * 4


@pytest.fixture(scope="module")
def clean() -> dict[int, tuple[str, str]]:
    return {
        n: (random_text(n, 3000 if n < 2 else 60, ALPHABETS[language]), language)
        for n, language in enumerate([*ALPHABETS] * 40)
    }


@pytest.fixture(scope="module")
def stages(spark, clean) -> list:
    """Return the input rows followed by the output rows of each pipeline stage."""
    rows = [(n, text, language, "site") for n, (text, language) in clean.items()]
    rows += [
        (100, None),
        (101, ""),
        (102, "12 34"),
        (103, random_text(0, 200, "абвгдежз")),
    ]
    rows += [
        (110 + n, f"{random_text(110 + n, 30, ALPHABETS['front'])}\n{FOOTER}")
        for n in range(3)
    ] + [(113, FOOTER)]
    rows += [(120, clean[0][0]), (121, clean[1][0] + " talk"), rows[5]]
    rows += [
        (130, f"{random_text(130, 50, ALPHABETS['back'])} token={SECRET}"),
        (None, random_text(131, 50, ALPHABETS["back"])),
    ]
    rows += [
        (n, f"{random_text(n, 200, ALPHABETS['front'])}\n{PASSAGE}") for n in (140, 141)
    ]
    rows += [
        (n, f"mild lane\n{random_text(150, 60, ALPHABETS['front'])}")
        for n in (150, 151)
    ]
    rows += [
        (
            n,
            "\n".join(
                random_text(("verse", line_idx), 4, ALPHABETS["back"])
                for line_idx in range(15)
            ),
        )
        for n in (160, 161)
    ]
    results = [
        create_documents_df(spark, rows).withColumns(
            {"secrets": lit(1), "dropped_lines": lit(2)}
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [records(result) for result in results]


def test_each_stage_drops_expected_documents(stages):
    ids_by_stage = [{row.doc_id for row in rows} for rows in stages]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        {100, 101, 102, 103},
        {113, 120, 151},
        {121, 161},
        set(),
        set(),
    ]
    assert len(stages[3]) == len(ids_by_stage[3])


def test_removes_boilerplate_and_secrets_and_preserves_clean_text(stages, clean):
    texts = {row.doc_id: row.text for row in stages[4]}
    assert [FOOTER in texts[n] for n in (110, 111, 112)] == [True, False, False]
    assert [PASSAGE in texts[n] for n in (140, 141)] == [True, False]
    assert texts[130].endswith(" token=<SECRET>")
    assert all(texts[n] == text for n, (text, _) in clean.items())
    assert all(
        row.n_chars == len(row.text) and (row.secrets, row.dropped_lines) == (1, 2)
        for row in stages[4]
    )
    assert all(row[name] == name for row in stages[4] for name in CONFLICTING_NAMES)


def test_packs_remaining_documents(stages):
    assert_valid_packing(stages[5], {row.doc_id: row.text for row in stages[4]})


def test_empty_corpus_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = spark.conf.getAll
    create_documents_from_texts(spark, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.getAll == original_conf
