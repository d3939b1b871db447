"""Finding credentials, and telling live ones from examples by who holds them. Built-in functions only.

A key from a tutorial turns up in many repositories of many owners; a leaked one belongs to one owner. Candidates are
counted by their SHA-256, so no secret is ever shuffled or written to scratch space.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from prepmill.functions.arrays import let, prefix_scan
from prepmill.functions.columns import named
from prepmill.llm.documents import DocumentColumns, annotate
from prepmill.operators.lookups import join_lookup
from prepmill.workspace import materialize


class SecretRule(NamedTuple):
    """The secret is group `group` of a Java pattern and ends the match. One shorter than `min_length` is none."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to a telling name, cloud access key ids, and long hexadecimal numbers.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Long strings with nothing around them to give them away. Only their look and their rarity make them secrets.
OPAQUE_TOKEN_RULE = SecretRule("opaque", r"(?<![\w+/-])[\w+/-]{20,}={0,2}")

_PLACEHOLDER = (
    r"(?i)example|sample|placeholder|change_?me|dummy|redacted|your[_-]|123456|(.)\1{5}"
)
_CHARACTER_RUN = r"[a-z]+|[A-Z]+|[0-9]+"
# Random letters and digits change between lower case, upper case and digits at six places in ten; names rarely do.
_MIN_RUNS_PER_CHARACTER = 0.4


def _matches(text: Column, rule: SecretRule) -> Column:
    """The leftmost non-overlapping matches, as (`value`, `end`, `match_start`), by adding up matches and gaps."""
    pattern = lit(rule.pattern)

    def with_start(found: Column, match: Column) -> Column:
        return found.withField("match_start", found["end"] - length(match))

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        found = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        found = zip_with(found, matches, with_start)
        return when(
            size(matches) > 0,
            F.filter(found, lambda match: length(match["value"]) >= rule.min_length),
        )

    return let(regexp_extract_all(text, pattern, 0), locate)


def _looks_random(value: Column) -> Column:
    changes_often = (
        regexp_count(value, lit(_CHARACTER_RUN))
        >= length(value) * _MIN_RUNS_PER_CHARACTER
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & changes_often
    )


def _find_candidates(rows: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """One row per match in `text`, with the other columns of its row."""
    by_rule = posexplode(array(*(_matches(col("text"), rule) for rule in rules))).alias(
        "rule_no", "matches"
    )
    matches = rows.select("*", by_rule).select("*", inline("matches"))
    value = col("value")
    kind = lit([rule.kind for rule in rules])[col("rule_no")]
    described = matches.where(
        (kind != OPAQUE_TOKEN_RULE.kind) | _looks_random(value)
    ).withColumns(
        {
            "kind": kind,
            "start": col("end") - length(value),
            "value_hash": unhex(sha2(value, 256)),
            "looks_live": ~value.rlike(_PLACEHOLDER),
        }
    )
    return described.drop("text", "matches", "value")


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    example_owners: int = 3,
    example_repositories: int = 5,
    fields: DocumentColumns = DocumentColumns(),
    output: str = "secrets",
) -> DataFrame:
    """Add `output`, a list of (`start`, `rule_no`, `end`, `kind`, `owners`, `repositories`, `verdict`, `match_start`).

    The list is sorted. Offsets count code points, the end exclusive. The secret begins at `start`, and the whole match,
    with the name that it is assigned to, at `match_start`. `owners` and `repositories` say how many hold the same value
    in the corpus. Without a `repository` column each distinct text is one, so mirrors of a leak do not excuse it.
    The verdict is the first that fits:

    - `example`: held by at least `example_owners` owners and `example_repositories` repositories;
    - `placeholder`: it reads like one, as `changeme` does;
    - `live`: held by one owner;
    - `shared`: held by a few.

    Every match of `rules` is reported. Random-looking strings are added, with the kind `opaque`, where they are live or
    shared. Every row is returned; null and empty texts get an empty list, and repeated rows count once. A null owner or
    repository is one more of them. An existing column `output` is replaced.
    """
    place = (
        struct(named(owner), named(repository))
        if repository
        else xxhash64(named(fields.text))
    )
    rows = docs.select(fields.key(), struct(named(owner)), place, named(fields.text))
    candidates = materialize(
        _find_candidates(
            rows.toDF("key", "owner", "repository", "text"), [*rules, OPAQUE_TOKEN_RULE]
        )
    )
    ownership = candidates.groupBy("value_hash").agg(
        count_distinct("owner").alias("owners"),
        count_distinct("repository").alias("repositories"),
    )
    verdict = (
        when(
            (col("owners") >= example_owners)
            & (col("repositories") >= example_repositories),
            "example",
        )
        .when(~col("looks_live"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    judged = join_lookup(candidates, materialize(ownership), ["value_hash"]).withColumn(
        "verdict", verdict
    )
    reported = judged.where(
        (col("kind") != OPAQUE_TOKEN_RULE.kind) | col("verdict").isin("live", "shared")
    )
    span = struct(
        "start",
        "rule_no",
        "end",
        "kind",
        "owners",
        "repositories",
        "verdict",
        "match_start",
    )
    spans = reported.groupBy("key").agg(sort_array(collect_set(span)))
    return annotate(
        docs, fields, spans, lambda found: {output: coalesce(found, array())}
    )


def redact(
    text: Column,
    secrets: Column,
    marker: str = "<SECRET>",
    spare: Sequence[str] = ("example",),
) -> Column:
    """The text with `marker` in place of its scanned secrets, except those whose verdict is in `spare`.

    Overlapping secrets get one marker. A null text stays null.
    """

    def rewrite(spans: Column) -> Column:
        def join_rest(characters: Column, resumes: Column) -> Column:
            stops = concat(spans["start"], array(size(characters)))

            def gap(resume: Column, stop: Column) -> Column:
                return when(
                    resume <= stop,
                    array_join(F.slice(characters, resume + 1, stop - resume), ""),
                )

            return array_join(zip_with(resumes, stops, gap), marker)

        resumes = prefix_scan(array_prepend(spans["end"], 0), greatest)
        rewritten = let(
            split(text, ""), lambda characters: join_rest(characters, resumes)
        )
        return when(size(spans) > 0, rewritten).otherwise(text)

    return let(F.filter(secrets, lambda span: ~span["verdict"].isin(*spare)), rewrite)
