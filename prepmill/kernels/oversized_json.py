"""Rewrite JSON that Spark's parser rejects because of size limits or duplicate keys into a form it accepts."""

import hashlib
import json
import re
from typing import Any

# Arrays and objects nested beyond this depth are validated and then emptied; no reader accesses them.
MAX_RETAINED_DEPTH = 64

_LENGTH_THRESHOLD = 900
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]|[^][{}"]++', re.DOTALL)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _load_shallow(text: str) -> Any:
    """Parse JSON, preserving numeric literals verbatim as bytes."""
    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=_reject_constant,
    )


def _load(text: str) -> Any:
    """Parse like `_load_shallow` at any depth, validating and emptying deeply nested containers innermost first."""
    tokens, open_positions = [], []
    for token in _TOKEN.findall(text):
        tokens.append(token)
        if token in ("[", "{"):
            open_positions.append(len(tokens) - 1)
        elif token in ("]", "}") and open_positions:
            start = open_positions.pop()
            if len(open_positions) >= MAX_RETAINED_DEPTH:
                _load_shallow("".join(tokens[start:]))
                tokens[start:] = [tokens[start] + token]
    return _load_shallow("".join(tokens))


def abridge(text: str | None) -> tuple[str, list[tuple[str, str]]] | None:
    """Deduplicate object keys and replace long strings with short placeholders.

    Returns the rewritten JSON and its (placeholder, original string) pairs, or None for null or invalid input.
    """
    if text is None:
        return None
    digest = hashlib.sha256(text.encode()).hexdigest()
    placeholders = {}

    def serialize(value: Any) -> str:
        if isinstance(value, list):
            return f"[{','.join(map(serialize, value))}]"
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{serialize(key)}:{serialize(entry)}"
                    for key, entry in value.items()
                )
                + "}"
            )
        if isinstance(value, bytes):
            return (
                value.decode()
                if len(value) < _LENGTH_THRESHOLD
                else f"{float(value):.17e}".replace("inf", "1e999")
            )
        if isinstance(value, str) and len(value) >= _LENGTH_THRESHOLD:
            value = placeholders.setdefault(
                value.encode(errors="replace").decode(), f"{digest}:{len(placeholders)}"
            )
        return json.dumps(value)

    try:
        return serialize(_load(text)), [
            (placeholder, value) for value, placeholder in placeholders.items()
        ]
    except ValueError:
        return None
