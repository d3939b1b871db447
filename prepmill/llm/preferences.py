"""Formatting chosen and rejected conversations for preference training. Built-in functions only.

The turns that both share from the start are the prompt, rendered once. What follows on each side is its completion,
with a mask of the characters that the loss applies to.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from prepmill.functions.arrays import prefix_scan
from prepmill.functions.columns import named
from prepmill.operators.lookups import join_lookup
from prepmill.workspace import materialize

_SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """A turn is `opening`, its role, `after_role`, its text, `closing` and `between`. The defaults give ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """A list of (`role`, `text`) as one string."""
        return array_join(transform(turns, self._turn), "")

    def mask(self, turns: Column) -> Column:
        """(`start`, `end`) in the rendered turns, in code points, of each text of the trained role with its closing."""

        def span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.between)
            start = end - len(self.closing) - length(turn["text"])
            return when(
                turn["role"] == self.trained_role,
                struct(start.alias("start"), end.alias("end")),
            )

        ends = prefix_scan(transform(turns, lambda turn: length(self._turn(turn))))
        return array_compact(zip_with(turns, ends, span))

    def _turn(self, turn: Column) -> Column:
        ending = lit(self.closing + self.between)
        return concat(
            lit(self.opening), turn["role"], lit(self.after_role), turn["text"], ending
        )


def _paginate_turns(turns: DataFrame) -> DataFrame:
    """Both sides of each page as sorted lists, with the number of leading turns they share and whether they differ."""
    turn = struct(col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    sides = (
        sort_array(collect_set(when(col("side") == side, turn))).alias(side)
        for side in _SIDES
    )
    same = zip_with(
        *_SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    pages = (
        turns.groupBy("pair", "page")
        .agg(*sides)
        .withColumn("fork", array_position(same, False).cast("int"))
    )
    differs = col("fork") > 0
    shared = when(differs, col("fork") - 1).otherwise(size("chosen"))
    return pages.withColumns({"differs": differs, "shared": shared})


def _find_divergence_pages(turns: DataFrame) -> DataFrame:
    """For the few pairs that have several pages, the first page on which their sides differ."""
    extents = turns.groupBy("pair").agg(
        (F.min("page") < F.max("page")).alias("is_long")
    )
    long_turns = join_lookup(
        turns,
        materialize(extents.where("is_long").select("pair")),
        ["pair"],
        "left_semi",
    )
    return materialize(
        _paginate_turns(long_turns)
        .where("differs")
        .groupBy("pair")
        .agg(F.min("page").alias("fork_page"))
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    pair: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
) -> DataFrame:
    """Format two tables of turns (`pair`, `turn`, `role`, `text`), where `turn` is the position in the conversation.

    Returns `pair_id`, `page`, `prompt_turns`, `prompt`, then `chosen`, `chosen_mask`, `rejected`, `rejected_mask`, and
    `trainable`, which says that both masks cover something. A pair is one row, page 0, unless it goes on beyond turn
    `page_turns`: then its pages, joined in order, give its strings, so that no task holds an endless conversation.

    Turns are compared by role and text. A null role or text is empty, and a null pair id is an id like any other.
    Repeated rows count once, turns with one number are ordered by role and text, and those without a number end page 0.
    Equal conversations are all prompt, and a missing side is an empty conversation. Other columns are ignored.
    """

    def turns_of(side: str, df: DataFrame) -> DataFrame:
        return df.select(
            struct(named(pair).alias("id")).alias("pair"),
            expr(f"nvl(turn DIV {page_turns}, 0)").alias("page"),
            lit(side).alias("side"),
            "turn",
            *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        )

    turns = turns_of("chosen", chosen).unionByName(turns_of("rejected", rejected))
    shared = when(col("page") > col("fork_page"), 0).otherwise(col("shared"))
    pages = join_lookup(
        _paginate_turns(turns), _find_divergence_pages(turns), ["pair"]
    ).withColumn("shared", shared)
    split = pages.select(
        col("pair.id").alias("pair_id"),
        "page",
        col("shared").alias("prompt_turns"),
        template.render(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *(F.slice(side, col("shared") + 1, size(side)).alias(side) for side in _SIDES),
    )
    completions = [
        column
        for side in _SIDES
        for column in (
            template.render(col(side)).alias(side),
            template.mask(col(side)).alias(f"{side}_mask"),
        )
    ]
    rows = split.select("pair_id", "page", "prompt_turns", "prompt", *completions)
    return rows.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )
