"""Tests for subword vocabularies and translation metrics against brute-force substring and n-gram counts."""

import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col
from prepmill.operators.metrics.translation import corpus_bleu
from prepmill.operators.sizing import MAX_BROADCAST_BYTES_CONF, measure_bytes
from prepmill.operators.text.subword_learning import SubwordLearner
from prepmill.operators.text.subwords import Subwords
from prepmill.plans.text import translation
from prepmill.sources.records import read_records
from prepmill.sources.tables import local_table, read_table
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.plain import align_line_pairs
from tests.support import assert_same_rows, records


def _tokens(line: str) -> list[str]:
    return [
        token
        for token in regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+", line.strip())
        if token != " "
    ]


def _cut(token: str, pieces) -> list[str]:
    remaining = (
        "".join(
            {"\\": "\\\\", "_": "\\u"}.get(c, c) if c in pieces else f"\\{ord(c)};"
            for c in token
        )
        + "_"
    )
    subwords = []
    while remaining:
        subwords.append(
            next(
                remaining[:size]
                for size in range(len(remaining), 0, -1)
                if remaining[:size] in pieces
            )
        )
        remaining = remaining[len(subwords[-1]) :]
    return subwords


def _learn(token_counts: Counter, min_count: int) -> list[str]:
    pieces = alphabet = set("".join(token_counts) + "<pad><EOS>\\_u;0123456789")
    for _ in range(4):
        counts = Counter()
        for token, n in token_counts.items():
            subwords = _cut(token, pieces)
            for suffix in ("".join(subwords[i:]) for i in range(len(subwords))):
                for size in range(len(suffix)):
                    counts[suffix[: size + 1]] += n
        pieces = set(alphabet)
        for piece in sorted(counts, key=len, reverse=True):
            if len(piece) > 1 and counts[piece] >= min_count:
                pieces.add(piece)
                counts.subtract(
                    {piece[:size]: counts[piece] for size in range(1, len(piece))}
                )
    return [
        "<pad>",
        "<EOS>",
        *sorted(pieces, key=lambda piece: (counts[piece], piece), reverse=True),
    ]


def _search(
    token_counts: Counter, target_size: int, tolerance: int, high: int
) -> list[tuple[int, int]]:
    low, trials = 1, []
    while True:
        min_count = (low + high) // 2
        trials.append((min_count, size := len(_learn(token_counts, min_count))))
        if abs(size - target_size) < tolerance or low >= high or min_count < 2:
            return trials
        low, high = (
            (min_count + 1, high) if size > target_size else (low, min_count - 1)
        )


@pytest.fixture(scope="module")
def tokens(data):
    train_lines = (
        row.line
        for row in data.rows("parallel_lines")
        if row.split == "train" and row.side != "output"
    )
    return Counter(token for line in train_lines for token in _tokens(line))


def test_learned_vocabulary_matches_reference(spark, data, tokens):
    assert_same_rows(
        translation.subword_vocabulary_learn(spark, data.path),
        enumerate(_learn(tokens, 6)),
    )


def test_vocabulary_size_search_matches_reference(spark, data, tokens):
    trials = _search(tokens, 32_768, 327, 1000)
    best_trial = min(trials, key=lambda trial: abs(trial[1] - 32_768))
    assert_same_rows(
        translation.subword_size_search(spark, data.path),
        [(i, *t, t == best_trial) for i, t in enumerate(trials)],
    )


def test_vocabulary_size_search_bisects_and_returns_closest_trial(spark):
    counts = Counter({f"{rank * 7919:x}": 200 // rank for rank in range(1, 150)})
    vocabulary, trials = SubwordLearner(
        local_table(spark, counts.items(), "token string, n bigint")
    ).search(90, 1, high=40)
    assert trials == _search(counts, 90, 1, 40)
    assert abs(vocabulary.pieces.count() - 90) == min(
        abs(size - 90) for _, size in trials
    )


def test_subword_encoding_round_trips_at_any_vocabulary_size(spark, either_size):
    counts = Counter(
        _tokens(" ".join(EDGE_CASE_TEXTS[:7] * 2) + " translate translation")
    )
    vocabulary = SubwordLearner(
        local_table(spark, counts.items(), "token string, n bigint")
    ).learn(2)
    assert_same_rows(vocabulary.pieces, enumerate(_learn(counts, 2)))
    texts = [*EDGE_CASE_TEXTS, "☃ never \\ seen_ж"]
    encoded_df = vocabulary.encode(
        local_table(spark, zip(texts), "text string"), col("text"), "ids"
    )
    assert_same_rows(
        vocabulary.decode(encoded_df, col("ids"), "back").drop("ids"),
        [(text, text.strip()) for text in texts],
    )


@pytest.mark.parametrize("times", [1, 3])
def test_long_token_counts_are_exact_below_and_at_min_count(spark, times):
    counts = Counter(
        {"".join(np.random.default_rng(0).choice(list("abcd"), 300)): times, "abba": 2}
    )
    vocabulary = SubwordLearner(
        local_table(spark, counts.items(), "token string, n bigint")
    ).learn(3)
    assert_same_rows(vocabulary.pieces, enumerate(_learn(counts, 3)))


def test_translation_records_match_reference_and_rerun_writes_only_missing_shard(
    spark, data, tokens, tmp_path
):
    piece_ids = {piece: i for i, piece in enumerate(_learn(tokens, 6))}
    split_counts = Counter()
    expected = []
    for (split, _), pairs in align_line_pairs(data, "source", "target").items():
        for pair in pairs:
            encoded_pair = (
                [
                    piece_ids[piece]
                    for token in _tokens(line)
                    for piece in _cut(token, piece_ids)
                ]
                + [1]
                for line in pair
            )
            expected.append(
                (
                    split,
                    split_counts[split],
                    split_counts[split] % 100 if split == "train" else 0,
                    *encoded_pair,
                )
            )
            split_counts[split] += 1
    lines_df = read_table(spark, data.path, "parallel_lines")
    assert_same_rows(
        translation.build_translation_records(lines_df, str(tmp_path)), expected
    )
    assert_same_rows(
        Subwords.load(spark, f"{tmp_path}/vocabulary/build-00000").pieces,
        enumerate(piece_ids),
    )
    assert "one-sided" in {
        row.corpus
        for row in records(spark.read.json(f"{tmp_path}/mismatched/build-00000"))
    }

    shard_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*.tfrecord.gz")
    }
    assert len(shard_mtimes) == 101
    (deleted_shard := max(shard_mtimes)).unlink()
    translation.build_translation_records(lines_df, str(tmp_path), min_count=10**6)
    assert [
        path for path, mtime in shard_mtimes.items() if path.stat().st_mtime_ns != mtime
    ] == [deleted_shard]
    assert sorted(
        row.inputs
        for row in read_records(
            spark, str(deleted_shard), "inputs array<int>"
        ).collect()
    ) == sorted(row[3] for row in expected if row[2] == 99)


def _ngrams(words: list[str], n: int) -> Counter:
    return Counter(zip(*(words[i:] for i in range(n))))


def _tokenize_for_bleu(text: str) -> list[str]:
    text = regex.sub(
        r"(\p{P})(\D)", r" \1 \2", regex.sub(r"(\D)(\p{P})", r"\1 \2 ", text)
    )
    return regex.sub(r"(\p{S})", r" \1 ", text).split()


def test_bleu_matches_reference(spark, data):
    expected = []
    for (_, name), pairs in align_line_pairs(data, "output", "target").items():
        for cased in (True, False):
            tokenized = [
                [_tokenize_for_bleu(text if cased else text.lower()) for text in pair]
                for pair in pairs
            ]
            hyp_len, ref_len = (sum(map(len, side)) for side in zip(*tokenized))
            matches = [
                sum(
                    (_ngrams(hyp, n) & _ngrams(ref, n)).total()
                    for hyp, ref in tokenized
                )
                for n in range(1, 5)
            ]
            totals = [
                sum(_ngrams(hyp, n).total() for hyp, _ in tokenized)
                for n in range(1, 5)
            ]
            precision_product, smoothing = 1.0, 1
            for match_count, total in zip(matches, totals):
                smoothing *= 1 if match_count else 2
                precision_product *= (
                    (match_count or 1 / smoothing) / total if total else 1
                )
            bleu = (
                100 * precision_product**0.25 * min(1, math.exp(1 - ref_len / hyp_len))
                if hyp_len
                else 0.0
            )
            expected.append((name, cased, hyp_len, ref_len, matches, totals, bleu))
    assert_same_rows(translation.bleu_score(spark, data.path), expected)


def test_only_cased_bleu_penalizes_case_differences(spark):
    df = local_table(
        spark,
        [("we sail to Oslo at 4.30; ok", "We sail to oslo at 4.30; ok")],
        "a string, b string",
    )
    scores = {row.cased: row.bleu for row in corpus_bleu(df, "a", "b").collect()}
    assert scores[True] < scores[False] == 100


def _lcs_length(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for word_a in a:
        prev_row, row = row, [0]
        for j, word_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if word_a == word_b else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def _rouge(hypothesis: str, reference: str) -> tuple[float, float]:
    hyp, ref = hypothesis.split(), reference.split()
    overlap = len(_ngrams(hyp, 2).keys() & _ngrams(ref, 2).keys())
    bigram_p, bigram_r = (
        overlap and overlap / len(_ngrams(side, 2)) for side in (hyp, ref)
    )
    lcs_p, lcs_r = (
        len(side) and _lcs_length(hyp, ref) / len(side) for side in (hyp, ref)
    )
    beta_sq = (lcs_p / (lcs_r + 1e-12)) ** 2
    return 2 * bigram_p * bigram_r / (bigram_p + bigram_r + 1e-8), (
        1 + beta_sq
    ) * lcs_r * lcs_p / (lcs_r + beta_sq * lcs_p + 1e-12)


def test_rouge_matches_reference(spark, data):
    corpora = align_line_pairs(data, "output", "target").items()
    expected = [
        (name, len(pairs), *np.mean([_rouge(*pair) for pair in pairs], axis=0))
        for (_, name), pairs in corpora
    ]
    assert_same_rows(translation.rouge_scores(spark, data.path), expected)


def test_vocabulary_is_not_broadcast_when_dict_exceeds_size_limit(spark, setting):
    pieces = ["<pad>", "<EOS>", *"\\_u;", *map(str, range(500))]
    pieces_df = local_table(spark, enumerate(pieces), "piece_id int, piece string")
    setting(MAX_BROADCAST_BYTES_CONF, str(2 * measure_bytes(pieces_df)))
    vocabulary = Subwords(pieces_df)
    assert vocabulary._shared is None
    (row,) = vocabulary.encode(
        local_table(spark, [("4997 12",)], "text string"), col("text"), "ids"
    ).collect()
    assert [pieces[piece_id] for piece_id in row.ids] == [
        "499",
        "7",
        "_",
        "12",
        "_",
        "<EOS>",
    ]
