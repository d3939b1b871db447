"""Extract columns from text using Grok patterns (`%{PATTERN:column}`) or named regex groups (`(?<column>...)`)."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_replace, split

# Built-in patterns for common log fields. Patterns may reference other patterns.
GROK_PATTERNS = {
    "INT": r"[+-]?[0-9]+",
    "NUMBER": r"[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)",
    "WORD": r"\b\w+\b",
    "CAPITALS": r"[A-Z]+",
    "SPACE": r"\s*",
    "NOTSPACE": r"\S+",
    "DATA": r".*?",
    "GREEDYDATA": r".*",
    "QUOTEDSTRING": r'"(?:[^"\\]++|\\.)*+"',
    "UUID": r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "IPV4": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "HOSTNAME": r"[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*",
    "PATH": r"/[^ ]*",
    "DATE": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "TIME": r"[0-9]{2}:[0-9]{2}:[0-9]{2}",
    "UTC_TIME": r"%{DATE}T%{TIME}Z",
}

_GROK_REFERENCE = re.compile(r"%\{(\w+)(?::(\w+))?\}")
# Escapes and character classes are matched only to skip any parentheses they contain.
_GROUP = re.compile(
    r"\\.|\[(?:\\.|[^\]\\])*\]|(?P<open>\((?!\?)|\(\?P?<(?P<name>\w+)>)"
)


def compile_pattern(
    pattern: str, custom_patterns: Mapping[str, str] | None = None
) -> tuple[str, dict[str, int]]:
    """Compile a Grok pattern to a plain regex and a mapping from group name to group index."""
    definitions = GROK_PATTERNS | dict(custom_patterns or {})
    groups = []

    def expand(ref: re.Match) -> str:
        if ref[1] not in definitions:
            raise ValueError(f"unknown pattern piece {ref[1]}")
        return f"(?{f'<{ref[2]}>' if ref[2] else ':'}{_GROK_REFERENCE.sub(expand, definitions[ref[1]])})"

    def register_group(token: re.Match) -> str:
        if token["open"]:
            groups.append(token["name"])
        return "(" if token["open"] else token[0]

    regex = _GROUP.sub(register_group, _GROK_REFERENCE.sub(expand, pattern))
    return regex, {name: index for index, name in enumerate(groups, 1) if name}


def extract_named_groups(
    text: Column, pattern: str, custom_patterns: Mapping[str, str] | None = None
) -> list[Column]:
    """Return one string column per named group of the first match. All are empty strings if there is no match."""
    regex, groups = compile_pattern(pattern, custom_patterns)
    # Run the regex only once: replace the match with its groups, wrapped in a unique delimiter, then split on it.
    delim = f"<{uuid.uuid4().hex}>"
    delimited = regexp_replace(
        text, regex, "".join(f"{delim}${group}" for group in groups.values()) + delim
    )
    parts = split(delimited, delim, len(groups) + 2)
    return [
        coalesce(get(parts, i), lit("")).alias(name) for i, name in enumerate(groups, 1)
    ]
