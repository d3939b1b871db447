"""Tests that compare the question answering plans with per-question reference implementations."""

import json
import string
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import regex
from prepmill.plans.text import questions
from tests.plain import ReferenceWordPieceTokenizer, padded, softmax
from tests.support import Record, assert_same_rows, records

CLS, SEP = 2, 3


@pytest.fixture(scope="module")
def asked(data):
    examples = []
    for article in data.rows("qa_articles"):
        for paragraph in article.paragraphs:
            words = list(
                regex.finditer(
                    r"[^ \t\r\n\N{NARROW NO-BREAK SPACE}]+", paragraph["context"]
                )
            )
            context_fields = {
                "context": paragraph["context"],
                "words": [w[0] for w in words],
                "starts": [w.start() for w in words],
            }
            examples += [
                Record(q, article_id=article.article_id, **context_fields)
                for q in paragraph["qas"]
            ]
    return examples


def _span(question: Record) -> tuple[str, int, int] | None:
    if question.is_impossible:
        return "", -1, -1
    if len(question.answers) != 1:
        return None
    text, start = question.answers[0].values()
    first, last = (
        sum(pos <= offset for pos in question.starts) - 1
        for offset in (start, start + len(text) - 1)
    )
    in_bounds = text and first >= 0 and start + len(text) <= len(question.context)
    return (
        (text, first, last)
        if in_bounds
        and " ".join(text.split()) in " ".join(question.words[first : last + 1])
        else None
    )


def test_flattened_examples(spark, data, asked):
    expected = [
        (q.id, q.article_id, q.question, len(q.words), *span)
        for q in asked
        if (span := _span(q))
    ]
    assert_same_rows(questions.qa_examples_flatten(spark, data.path), expected)


def test_sliding_window_features(spark, data, asked):
    tokenizer = ReferenceWordPieceTokenizer(data.model("wordpieces").entries)
    expected = []
    for question in filter(_span, asked):
        text, first, last = _span(question)
        word_token_pairs = [
            (i, token_id)
            for i, word in enumerate(question.words)
            for token_id in tokenizer.ids(word)
        ]
        context_ids = [token_id for _, token_id in word_token_pairs]
        query_ids = tokenizer.ids(question.question)[:64]
        answer_ids = tokenizer.ids(text)
        span = [
            pos
            for pos, (word_index, _) in enumerate(word_token_pairs)
            if first <= word_index <= last
        ]
        candidates = (span[i : i + len(answer_ids)] for i in range(len(span)))
        span = next(
            (
                c
                for c in candidates
                if answer_ids and [context_ids[i] for i in c] == answer_ids
            ),
            span,
        )
        windows = [range(min(381 - len(query_ids), len(context_ids)))]
        while windows[-1].stop < len(context_ids):
            windows.append(
                range(
                    windows[-1].start + 128,
                    min(windows[-1].stop + 128, len(context_ids)),
                )
            )
        context_scores = [
            [
                100 * min(i - w.start, w.stop - 1 - i) + len(w) if i in w else -1
                for w in windows
            ]
            for i in range(len(context_ids))
        ]
        for window_no, window in enumerate(windows):
            segment_a = [CLS, *query_ids, SEP]
            segment_b = [*context_ids[window.start : window.stop], SEP]
            has_answer = span and span[0] in window and span[-1] in window
            positions = [
                span[end] - window.start + len(segment_a) if has_answer else 0
                for end in (0, -1)
            ]
            inputs = padded(segment_a + segment_b, 384), padded(
                [0] * len(segment_a) + [1] * len(segment_b), 384
            )
            expected.append(
                (
                    question.id,
                    window_no,
                    *inputs,
                    *positions,
                    [np.argmax(context_scores[i]) == window_no for i in window],
                )
            )
    assert_same_rows(questions.qa_window_features(spark, data.path), expected)


def test_best_answers(spark, data, asked):
    expected = []
    for q in (
        q
        for q in asked
        if len(q.start_logits or ()) == len(q.end_logits or ()) == len(q.words) + 1
    ):
        starts, ends = (
            np.argsort(-np.array(logits), kind="stable")[:20]
            for logits in (q.start_logits, q.end_logits)
        )
        scores = {}
        for neg_score, first, last in sorted(
            (-q.start_logits[s] - q.end_logits[e], s, e)
            for s in starts
            for e in ends
            if 0 < s <= e < s + 30
        ):
            scores.setdefault(" ".join(q.words[first - 1 : last]), -neg_score)
        n_best = list(scores)[:20]
        null_score = q.start_logits[0] + q.end_logits[0]
        margin = null_score - scores[n_best[0]] if n_best else None
        expected.append(
            (
                q.id,
                n_best[0] if n_best and margin <= 0 else "",
                n_best,
                softmax([*map(scores.get, n_best), null_score]),
                margin,
            )
        )
    assert_same_rows(questions.qa_best_answers(spark, data.path), expected)


def test_aligns_labelled_spans_with_source_text(spark, data, asked):
    tokenizer = ReferenceWordPieceTokenizer(data.model("wordpieces").entries)
    by_id = {q.id: q for q in asked}
    expected = []
    for window in records(
        questions.qa_window_features(spark, data.path).where("start_position > 0")
    ):
        question, bounds = by_id[window.question_id], (
            window.start_position,
            window.end_position,
        )
        token_to_word = [
            i for i, word in enumerate(question.words) for _ in tokenizer.ids(word)
        ]
        first, last = (
            token_to_word[128 * window.window_no + pos - window.segment_ids.index(1)]
            for pos in bounds
        )
        decoded = " ".join(
            tokenizer.entries[token_id]
            for token_id in window.input_ids[bounds[0] : bounds[1] + 1]
        )
        decoded, source = decoded.replace(" ##", "").replace("##", ""), " ".join(
            question.words[first : last + 1]
        )
        tokenized, text = " ".join(tokenizer.tokens(source)), source
        tokenized_offsets, source_offsets = (
            [i for i, c in enumerate(s) if c != " "] for s in (tokenized, source)
        )
        if decoded in tokenized and len(tokenized_offsets) == len(source_offsets):
            offset_map = dict(zip(tokenized_offsets, source_offsets))
            start = tokenized.index(decoded)
            text = source[offset_map[start] : offset_map[start + len(decoded) - 1] + 1]
        answer = " ".join(
            regex.findall(r"\P{White_Space}+", question.answers[0]["text"])
        )
        expected.append(
            (question.id, window.window_no, decoded, source, text, text == answer)
        )
    assert_same_rows(questions.qa_span_source_text(spark, data.path), expected)


def _normalize_answer(text: str) -> list[str]:
    unpunctuated = "".join(c for c in text.lower() if c not in string.punctuation)
    return regex.sub(
        r"(?<![\p{L}\p{N}])(a|an|the)(?![\p{L}\p{N}])", " ", unpunctuated
    ).split()


def _exact_match_and_f1(question: Record, version: str) -> tuple[float, float]:
    if question.submitted is None:
        return 0.0, 0.0
    pred = _normalize_answer(question.submitted)
    gold_answers = [_normalize_answer(answer["text"]) for answer in question.answers]
    if version == "v2":
        gold_answers = list(filter(None, gold_answers)) or [[]]

    def f1(gold: list[str]) -> float:
        overlap = (Counter(pred) & Counter(gold)).total()
        return (
            2 / (len(pred) / overlap + len(gold) / overlap)
            if overlap
            else float(version == "v2" and pred == gold)
        )

    return float(pred in gold_answers), max(map(f1, gold_answers))


def test_exact_match_and_f1_scores(spark, data, asked):
    eval_sets = {
        "v1": [q for q in asked if q.answers],
        "v2": [q for q in asked if q.submitted is not None],
    }
    expected = [
        (
            version,
            len(rows),
            *np.mean([_exact_match_and_f1(q, version) for q in rows], axis=0),
        )
        for version, rows in eval_sets.items()
    ]
    assert_same_rows(questions.qa_scores(spark, data.path), expected)


def test_best_thresholds(spark, data, asked):
    ordered = sorted(
        (q for q in asked if q.submitted is not None),
        key=lambda q: (q.no_answer_prob, q.id),
    )
    expected = []
    for i, metric in enumerate(("exact_match", "f1")):
        deltas = (
            _exact_match_and_f1(q, "v2")[i] if q.answers else -(q.submitted != "")
            for q in ordered
        )
        totals = np.array(
            list(accumulate(deltas, initial=sum(not q.answers for q in ordered)))
        )
        threshold = [0.0, *(q.no_answer_prob for q in ordered)][
            np.argmax(totals >= totals.max() - 1e-6)
        ]
        expected.append(
            (metric, len(ordered), 100 * totals.max() / len(ordered), threshold)
        )
    assert_same_rows(questions.qa_best_threshold(spark, data.path), expected)
