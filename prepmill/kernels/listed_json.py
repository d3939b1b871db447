"""Streaming parser that yields the elements of a single large array in a JSON file."""

import json
import re
from collections.abc import Iterator
from contextlib import suppress
from typing import TextIO

_NON_WHITESPACE = re.compile(r"[^ \t\r\n]")
_VALUE_END = re.compile(r"[ \t\r\n]*[],:}]")


class _JsonStreamReader:
    """Forward-only reader over a JSON stream that discards consumed input."""

    def __init__(self, stream: TextIO, chunk_size: int):
        self._stream = stream
        self._chunk_size = chunk_size
        self._text = ""
        self._at = 0

    def expect(self, allowed_tokens: str) -> str:
        """Consume and return the next non-whitespace character, which must be one of `allowed_tokens`."""
        if (token := self._peek()) not in allowed_tokens:
            raise ValueError(
                f"malformed JSON: found {token} in place of one of {allowed_tokens}"
            )
        self._at += 1
        return token

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self._peek()
        while True:
            with suppress(json.JSONDecodeError):
                start, end = (
                    self._at,
                    json.JSONDecoder().raw_decode(self._text, self._at)[1],
                )
                # A number may span chunks, so only accept a value once the delimiter after it has been read.
                if _VALUE_END.match(self._text, end):
                    self._at = end
                    return self._text[start:end]
            self._read_on()

    def members(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield before each member of an array or object. The caller must consume the member."""
        token = self.expect(open_token)
        if self._peek() == close_token:
            token = self.expect(close_token)
        while token != close_token:
            yield
            token = self.expect("," + close_token)

    def _peek(self) -> str:
        while not (match := _NON_WHITESPACE.search(self._text, self._at)):
            self._read_on()
        self._at = match.start()
        return match[0]

    def _read_on(self) -> None:
        remaining = self._text[self._at :]
        if not (chunk := self._stream.read(max(self._chunk_size, len(remaining)))):
            raise ValueError(f"malformed or unfinished JSON at {remaining[:40]!r}")
        self._text, self._at = remaining + chunk, 0


def iter_json_array_elements(
    stream: TextIO, key: str, chunk_size: int = 1 << 20
) -> Iterator[str]:
    """Yield the raw JSON of each element in the array under `key`. Memory use scales only with the largest element."""
    reader = _JsonStreamReader(stream, chunk_size)
    for _ in reader.members("{", "}"):
        name = json.loads(reader.value())
        reader.expect(":")
        if name == key:
            yield from (reader.value() for _ in reader.members("[", "]"))
        else:
            reader.value()
