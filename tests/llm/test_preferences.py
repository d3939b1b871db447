import re

from pyspark.sql.functions import lit

from prepmill.llm.preferences import ChatTemplate, format_preferences
from prepmill.sources.tables import local_table
from tests.support import index_by_key, get_executed_plan, records

COMPACT_TEMPLATE = ChatTemplate(
    opening="[", after_role="]", closing=".", between=" ", trained_role="a"
)


# All chat turns in this file are synthetic test data.
def create_turns_df(spark, rows):
    turns_df = local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {name: lit(0) for name in ("pair", "page", "side", "chosen")}
    )


def make_conversation_rows(conv_id, *texts):
    return [(conv_id, turn, "ua"[turn % 2], text) for turn, text in enumerate(texts)]


def masked(row, response_col: str) -> list[str]:
    return [
        row[response_col][span["start"] : span["end"]]
        for span in row[f"{response_col}_mask"]
    ]


def test_default_template(spark):
    prompt = [(1, 0, "system", "Be kind"), (1, 1, "user", "Hi")]
    pair_dfs = (
        create_turns_df(spark, [*prompt, (1, 2, "assistant", response)])
        for response in ("Hello 🙂", "No")
    )
    result = format_preferences(*pair_dfs)
    (row,) = records(result)
    assert (
        row.prompt
        == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    )
    assert row.rejected == "<|im_start|>assistant\nNo<|im_end|>\n"
    assert (masked(row, "chosen"), masked(row, "rejected")) == (
        ["Hello 🙂<|im_end|>"],
        ["No<|im_end|>"],
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))


def test_extracts_common_prefix_and_handles_edge_case_turns(spark, either_size):
    long_text = "é" * 300_000
    chosen = [
        *make_conversation_rows(1, "q", "r", "s", "🙂 good", "t", "same"),
        *make_conversation_rows(2, "q", "r") * 2,
        *make_conversation_rows(3, "q", "r"),
        *make_conversation_rows(4, "one", long_text),
        *make_conversation_rows(5, "alone"),
        *[
            (None, None, "a", "last"),
            (None, 0, None, None),
            (None, 1, "u", "y"),
            (None, 1, "u", "x"),
        ],
    ]
    rejected = [
        *make_conversation_rows(1, "q", "r", "s", "bad", "t", "same"),
        *[(2, 10, "u", "q"), (2, 20, "a", "r")],
        *make_conversation_rows(3, "q", "r", "more", ""),
        *make_conversation_rows(4, "other", "r"),
        *[(None, 0, "", ""), (None, 1, "a", "x")],
    ]
    result = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, rejected),
        template=COMPACT_TEMPLATE,
    )
    rows = index_by_key(records(result), "pair_id")
    assert {
        key: (r.prompt_turns, r.prompt, r.chosen, r.rejected, r.trainable)
        for key, r in rows.items()
    } == {
        1: (
            3,
            "[u]q. [a]r. [u]s. ",
            "[a]🙂 good. [u]t. [a]same. ",
            "[a]bad. [u]t. [a]same. ",
            True,
        ),
        2: (2, "[u]q. [a]r. ", "", "", False),
        3: (2, "[u]q. [a]r. ", "", "[u]more. [a]. ", False),
        4: (0, "", f"[u]one. [a]{long_text}. ", "[u]other. [a]r. ", True),
        5: (0, "", "[u]alone. ", "", False),
        None: (1, "[]. ", "[u]x. [u]y. [a]last. ", "[a]x. ", True),
    }
    assert (masked(rows[1], "chosen"), masked(rows[3], "rejected")) == (
        ["🙂 good.", "same."],
        ["."],
    )


def test_paginates_long_conversation_without_losing_turns(spark):
    texts = [str(n) for n in range(100)]
    pair_dfs = (
        create_turns_df(
            spark, make_conversation_rows(1, *texts[:45], response, *texts[46:])
        )
        for response in ("good", "bad")
    )
    pages = sorted(
        records(
            format_preferences(*pair_dfs, template=COMPACT_TEMPLATE, page_turns=16)
        ),
        key=lambda row: row.page,
    )
    assert [page.prompt_turns for page in pages] == [16, 16, 13, 0, 0, 0, 0]
    assert "".join(page.prompt for page in pages) == "".join(
        f"[{'ua'[n % 2]}]{n}. " for n in range(45)
    )
    training_targets = [text for page in pages for text in masked(page, "rejected")]
    assert training_targets == ["bad.", *(f"{n}." for n in range(47, 100, 2))]


def test_empty_tables(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
