"""Unoptimized Python reference implementations shared by several test modules."""

import json
import string
import unicodedata
from functools import cache

import numpy as np
import regex

from tests.support import Record, Tables, index_by_key, group_by_key


def parse_strict_json(text: str | None):
    """Parse `text` as JSON, returning None if it is invalid. NaN and Infinity literals are rejected."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def is_integer(value, bits: int = 64) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def is_number(value) -> bool:
    return type(value) in (int, float)


def softmax(scores) -> list[float]:
    exp_scores = np.exp(np.array(scores) - max(scores))
    return (exp_scores / exp_scores.sum()).tolist()


def padded(values: list, length: int) -> list:
    return values + [0] * (length - len(values))


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", (text or "").lower())


def linear_margins(model: Record, features) -> list[float]:
    return (
        np.array(model.weights) @ np.array(list(features), float) + model.bias
    ).tolist()


def evaluate_trees(model: Record, features: list) -> tuple[list[float], list[int]]:
    """Return the per-class margins and the index of the leaf reached in each tree."""
    margins, leaf_indices = list(model.bias), []
    for tree in model.trees:
        node_index = 0
        while (node := tree["nodes"][node_index])["feature"] is not None:
            value = features[node["feature"]]
            node_index = (
                node["left_no"]
                if (node["null_left"] if value is None else value <= node["threshold"])
                else node["right_no"]
            )
        margins[tree["class_no"]] += node["leaf"]
        leaf_indices.append(node_index)
    return margins, leaf_indices


def parse_request_rows(model: Record, body: dict, strict: bool = False) -> list[list]:
    if model.kind == "linear":
        rows = body.get("instances", [])
        is_valid = all(
            isinstance(row, list)
            and len(row) == len(model.features)
            and all(map(is_number, row))
            for row in rows
        )
        return rows if is_valid else []
    rows = []
    for batch in body.get("inputs", []):
        if not isinstance(batch, dict):
            return []
        batch = {
            name: values
            for name, values in batch.items()
            if strict or name in model.features
        }
        if (
            not all(isinstance(values, list) for values in batch.values())
            or len(set(map(len, batch.values()))) > 1
        ):
            return []
        if not all(x is None or is_number(x) for x in sum(batch.values(), [])):
            return []
        rows += [
            list(map(dict(zip(batch, row)).get, model.features))
            for row in zip(*batch.values())
        ]
    return rows


def predict_row(model: Record, row: list) -> str:
    margins = (
        linear_margins(model, row)
        if model.kind == "linear"
        else evaluate_trees(model, row)[0]
    )
    return model.classes[np.argmax(margins)]


def expected_response(request: Record, data: Tables, strict: bool = False) -> tuple:
    model = index_by_key(data.rows("model_store"), "name").get(request.model)
    body = parse_strict_json(request.body)
    if model is None or model.kind == "vocabulary":
        return request.request_id, request.model, 404, None, None
    if not isinstance(body, dict) or not all(
        isinstance(body.get(key, []), list) for key in ("instances", "inputs")
    ):
        return request.request_id, request.model, 400, None, None
    predictions = [
        predict_row(model, row) for row in parse_request_rows(model, body, strict)
    ]
    return (
        request.request_id,
        request.model,
        *((200, model.version, predictions) if predictions else (500, None, None)),
    )


def get_valid_photos(data: Tables) -> list[Record]:
    return [photo for photo in data.rows("photos") if len(photo.pixels or b"") == 192]


def align_line_pairs(
    data: Tables, left: str, right: str
) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """Return aligned line pairs for each (split, corpus) whose two sides have the same nonzero line count."""
    lines = sorted(
        data.rows("parallel_lines"),
        key=lambda row: (row.split, row.corpus, row.line_id),
    )
    corpora = group_by_key(lines, lambda row: (row.split, row.corpus))
    sides = {
        key: [[row.line for row in rows if row.side == side] for side in (left, right)]
        for key, rows in corpora.items()
    }
    return {
        key: list(zip(a, b)) for key, (a, b) in sides.items() if len(a) == len(b) > 0
    }


class ReferenceWordPieceTokenizer:
    """Character-by-character reference implementation of WordPiece tokenization."""

    def __init__(self, entries: list[str]):
        self.entries = entries
        self.index = {entry: token_id for token_id, entry in enumerate(entries)}
        self._cut, self._split = cache(self._cut_token), cache(self._split_word)

    @staticmethod
    def _split_word(word: str) -> list[str]:
        unaccented = (
            c
            for c in unicodedata.normalize("NFD", word.lower())
            if unicodedata.category(c) != "Mn"
        )
        return "".join(
            (
                f" {c} "
                if c in string.punctuation or unicodedata.category(c)[0] == "P"
                else c
            )
            for c in unaccented
        ).split()

    def tokens(self, text: str | None) -> list[str]:
        text = regex.sub(
            r"(?![\t\n\r])[\p{Cc}\p{Cf}\N{REPLACEMENT CHARACTER}]", "", text or ""
        )
        return [
            token
            for word in regex.sub(r"\p{Unified_Ideograph}", r" \g<0> ", text).split()
            for token in self._split(word)
        ]

    def _cut_token(self, token: str) -> list[int]:
        ids, suffix = [], token
        while suffix and len(token) <= 200:
            match_lengths = [
                n
                for n in range(1, len(suffix) + 1)
                if "##" * bool(ids) + suffix[:n] in self.index
            ]
            if not match_lengths:
                break
            ids.append(self.index["##" * bool(ids) + suffix[: match_lengths[-1]]])
            suffix = suffix[match_lengths[-1] :]
        return [self.index["[UNK]"]] if suffix else ids

    def ids(self, text: str | None) -> list[int]:
        return [
            piece_id for token in self.tokens(text) for piece_id in self._cut(token)
        ]
