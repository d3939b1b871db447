"""Boilerplate line removal using templates mined with a fixed-depth log parsing tree (Drain; He et al., 2017).

Lines are routed to a leaf by token count and leading tokens. Within a leaf, token frequencies determine which of the
remaining tokens are constants and which are variable fields. Unlike the usual incremental clustering, frequencies are
aggregated, so templates do not depend on row order and a skewed leaf is never collected into a single task.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bit_xor,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    get,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from prepmill.functions.arrays import let
from prepmill.functions.columns import named
from prepmill.llm.documents import DocumentColumns, annotate
from prepmill.operators.lookups import join_lookup
from prepmill.workspace import materialize

WILDCARD = "<*>"

_IRREGULAR_WHITESPACE = r"[\t-\r]\s*| \s+"
_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ \d]*+\d[^ ]*"


class Boilerplate(NamedTuple):
    """Recurring templates (`template_id`, `template`, `documents`, `first`) and the lines that match them."""

    templates: DataFrame
    lines: DataFrame


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _select_lines(lines: Column, line_numbers: Column) -> Column:
    return transform(line_numbers, lambda line_no: lines[line_no])


@dataclass(frozen=True)
class TemplateTree:
    """Mines line templates that recur across documents.

    Text is split into lines on line feeds and into tokens on ASCII whitespace. Tokens containing a digit are masked as
    variable fields up front, unless the line has no other tokens. Two lines share a template only if they have the same
    token count, the same `depth` leading tokens, and match on at least a `similarity` fraction of the rest. A template
    is recurring if it appears in at least `min_documents` documents.

    Only short lines match by chance, so `min_documents_long` documents are enough for a template longer than
    `short_chars` characters (a variable field counts as one). That threshold also applies to a short template found in
    exactly the same documents as such a long one, so that the short lines of a duplicated text are removed too.
    """

    depth: int = 3
    similarity: float = 0.6
    min_documents: int = 3
    fields: DocumentColumns = DocumentColumns()
    min_documents_long: int = 2
    short_chars: int = 50

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.similarity <= 1 or self._fewest_documents < 2:
            raise ValueError(
                "need depth >= 1, similarity in (0, 1], min_documents >= 2 and min_documents_long >= 2"
            )

    def drop_recurring(
        self, docs: DataFrame, keep_first: bool = True, output: str = "dropped_lines"
    ) -> DataFrame:
        """Remove lines that match a recurring template and list their zero-based line numbers in `output`.

        With `keep_first`, each template's lines are kept in the document with the lowest id, preserving one copy of
        duplicated text. All rows are returned, with other lines and columns unchanged. Blank lines and null or empty
        texts are always preserved. Rows with the same id and text count as one document and get the same result; null
        ids sort first. An existing `output` column is overwritten.
        """
        lines = self.mine(docs).lines
        if keep_first:
            lines = lines.where(col("key") != col("first"))
        text = named(self.fields.text)

        def remove_lines(dropped: Column) -> dict[str, Column]:
            def join_remaining(lines: Column) -> Column:
                remaining = array_except(sequence(lit(0), size(lines) - 1), dropped)
                return array_join(_select_lines(lines, remaining), "\n")

            return {
                self.fields.text: when(dropped.isNull(), text).otherwise(
                    let(_split_lines(text), join_remaining)
                ),
                output: coalesce(dropped, array()),
            }

        return annotate(
            docs,
            self.fields,
            lines.groupBy("key").agg(sort_array(collect_set("line_no"))),
            remove_lines,
        )

    def mine(self, docs: DataFrame) -> Boilerplate:
        """Return the recurring templates and their matching lines as (`template_id`, `key`, `line_no`, `first`).

        `key` and `first` are document keys; `first` is the lowest key among the documents containing the template.
        """
        docs = docs.select(
            named(self.fields.id).alias("doc_id"), named(self.fields.text).alias("text")
        )
        candidates = self._lines_in_busy_leaves(docs)
        templates = materialize(
            self._generalize(self._distinct_lines(docs, candidates))
        )
        occurrences = join_lookup(
            candidates, templates.drop("template"), ["shape"], "inner"
        ).drop("shape")
        recurring = self._recurring(occurrences)
        return Boilerplate(
            templates.select("template_id", "template")
            .distinct()
            .join(recurring, "template_id"),
            join_lookup(
                occurrences.drop("is_long"),
                recurring.drop("documents"),
                ["template_id"],
                "inner",
            ),
        )

    @property
    def _fewest_documents(self) -> int:
        return min(self.min_documents, self.min_documents_long)

    def _recurring(self, occurrences: DataFrame) -> DataFrame:
        """Return (`template_id`, `documents`, `first`) for templates that meet their document frequency threshold."""
        doc_count = col("documents")
        stats = occurrences.drop("line_no").distinct().groupBy("template_id", "is_long")
        doc_set_hash = bit_xor(xxhash64("key")).alias("users_digest")
        stats = stats.agg(
            count("*").alias("documents"), F.min("key").alias("first"), doc_set_hash
        )
        stats = materialize(stats.where(doc_count >= self._fewest_documents))
        copies = stats.where(col("is_long") & (doc_count >= self.min_documents_long))
        copies = materialize(
            copies.select("users_digest", lit(True).alias("copied")).distinct()
        )
        result = join_lookup(stats, copies, ["users_digest"]).where(
            col("copied") | (doc_count >= self.min_documents)
        )
        return materialize(result.select("template_id", "documents", "first"))

    def _parse(self, lines: DataFrame) -> DataFrame:
        """Normalize `line` and add `leaf` (a hash of its tree path) and `shape` (a hash of the normalized line)."""
        line = col("line")
        masked = when(
            line.rlike(r"\d"), regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
        )
        has_constants = btrim("masked", lit(WILDCARD + " ")) != ""
        space_count = octet_length(line) - octet_length(replace(line, lit(" ")))
        return (
            lines.withColumn(
                "line", trim(regexp_replace(line, _IRREGULAR_WHITESPACE, " "))
            )
            .withColumn("masked", masked)
            .withColumn("line", when(has_constants, col("masked")).otherwise(line))
            .withColumn(
                "leaf", xxhash64(space_count, substring_index(line, " ", self.depth))
            )
            .withColumn("shape", xxhash64(line))
            .drop("masked")
        )

    def _lines_in_busy_leaves(self, docs: DataFrame) -> DataFrame:
        """Return (`key`, `line_no`, `shape`) for lines in leaves large enough to contain a recurring template."""
        keyed = docs.select(DocumentColumns().key().alias("key"), "text")
        lines = keyed.select(
            "key", posexplode(_split_lines(col("text"))).alias("line_no", "line")
        )
        lines = materialize(
            self._parse(lines.where(col("line").rlike(r"\S"))).drop("line")
        )
        frequent_leaves = (
            lines.groupBy("leaf")
            .count()
            .where(col("count") >= self._fewest_documents)
            .select("leaf")
        )
        return materialize(
            join_lookup(
                lines, materialize(frequent_leaves), ["leaf"], "left_semi"
            ).drop("leaf")
        )

    def _distinct_lines(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return distinct candidates as (`line`, `leaf`, `shape`). Text is only fetched here, once per shape."""

        def fetch_lines(line_numbers: Column) -> dict[str, Column]:
            lines = let(
                _split_lines(col("text")),
                lambda lines: _select_lines(lines, line_numbers),
            )
            return {"lines": when(line_numbers.isNotNull(), lines)}

        locations = (
            candidates.groupBy("shape")
            .agg(F.min(struct("key", "line_no")).alias("place"))
            .select("place.*")
        )
        fetched = annotate(
            docs,
            DocumentColumns(),
            locations.groupBy("key").agg(collect_list("line_no")),
            fetch_lines,
        )
        return materialize(
            self._parse(
                fetched.select(explode_outer("lines").alias("line")).dropna()
            ).distinct()
        )

    def _shared_in_pairs(self, lines: DataFrame) -> DataFrame:
        """Return (`shape`, `shared`) for leaves with two distinct lines, avoiding a token-level shuffle."""

        def to_vote(match: Column, pos: Column) -> Column:
            return when(
                match & (pos >= self.depth),
                struct(lit(2).cast("long").alias("votes"), pos.alias("at")),
            )

        pairs = lines.groupBy("leaf").agg(
            collect_list(struct("shape", "line")).alias("pair")
        )
        matches = zip_with(
            *(split(col("pair.line")[side], " ") for side in (0, 1)),
            lambda a, b: a == b
        )
        pairs = pairs.withColumn("shared", array_compact(transform(matches, to_vote)))
        return pairs.select(explode("pair.shape").alias("shape"), "shared")

    def _generalize(self, lines: DataFrame) -> DataFrame:
        """Return (`shape`, `template`, `template_id`, `is_long`) for each distinct line.

        A token's frequency (`votes`) is the number of distinct lines in its leaf that have it at the same position.
        Each line keeps the most frequent `similarity` fraction of its non-prefix tokens, including ties.
        """
        tokens = split("line", " ")
        leaf_sizes = materialize(
            lines.groupBy("leaf").agg(count("*").alias("voters")).where("voters > 1")
        )
        leaf_lines = materialize(join_lookup(lines, leaf_sizes, ["leaf"], "inner"))
        exploded = leaf_lines.where("voters > 2").select(
            "shape", "leaf", posexplode(tokens).alias("at", "token")
        )
        token_key = xxhash64("leaf", "at", "token").alias("cell")
        exploded = exploded.where(col("at") >= self.depth).select(
            "shape", "at", token_key
        )
        token_counts = materialize(
            exploded.groupBy("cell").agg(count("*").alias("votes")).where("votes > 1")
        )
        shared = join_lookup(exploded, token_counts, ["cell"], "inner").groupBy("shape")
        shared = shared.agg(
            sort_array(collect_list(struct("votes", "at")), asc=False).alias("shared")
        )
        shared = shared.unionByName(
            self._shared_in_pairs(leaf_lines.where("voters = 2"))
        )

        def build_template(tokens: Column) -> Column:
            min_constants = ceil(
                F.round((size(tokens) - self.depth) * self.similarity, 6)
            ).cast("int")
            cutoff = get("shared", min_constants - 1)["votes"]
            constant_positions = let(
                cutoff,
                lambda cutoff: F.filter("shared", lambda x: x["votes"] >= cutoff)["at"],
            )
            wildcard_positions = array_except(
                sequence(lit(self.depth), size(tokens) - 1), constant_positions
            )
            literal_positions = concat(
                sequence(lit(0), lit(self.depth - 1)), constant_positions
            )
            indexed_tokens = concat(
                transform(
                    literal_positions,
                    lambda pos: struct(pos.alias("at"), tokens[pos].alias("token")),
                ),
                transform(
                    wildcard_positions,
                    lambda pos: struct(pos.alias("at"), lit(WILDCARD).alias("token")),
                ),
            )
            return when(
                cutoff.isNotNull(), array_join(sort_array(indexed_tokens)["token"], " ")
            )

        template = coalesce(
            when(col("shared").isNotNull(), let(tokens, build_template)), "line"
        )
        templates = lines.join(shared, "shape", "left").select(
            "shape", template.alias("template")
        )
        is_long = (
            length(replace("template", lit(WILDCARD), lit("*"))) > self.short_chars
        )
        return templates.withColumns(
            {"template_id": xxhash64("template"), "is_long": is_long}
        )
