"""Learn a subword vocabulary from token counts.

Each iteration segments every token into the current pieces and adds the token's count to every substring that starts
at a piece boundary. Substrings are processed longest first: one that reaches the minimum count becomes a piece, and its
count is subtracted from its prefixes.

Only suffixes are shuffled, not all substrings: in the suffix trie, a node's count is that of the suffixes ending there
plus its children's residual counts, which takes one stack-based pass over the sorted suffixes to compute. Suffixes are
range-partitioned evenly, so a frequent prefix is spread over many tasks. The few prefixes that span a partition
boundary (at most one per character of the boundary) are merged afterwards.
Multiple minimum counts are trained in the same jobs, keyed by the `min_count` column.
"""

import os.path
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    split,
    substring,
)

from prepmill.functions.buckets import bucketize
from prepmill.functions.columns import literal
from prepmill.functions.draws import random_below, uniform
from prepmill.functions.text import tokenize_reversibly
from prepmill.kernels.words import longest_matches
from prepmill.operators.ordering import number_rows
from prepmill.operators.sizing import broadcast_limit, row_bytes, task_count
from prepmill.operators.text.lattices import cut_by_join
from prepmill.operators.text.subwords import (
    ESCAPE_CHARACTERS,
    RESERVED,
    Subwords,
    escape_token,
)
from prepmill.sources.tables import local_table
from prepmill.workspace import materialize_with_metrics

_SCHEMA = "min_count bigint, piece string, n bigint"
_COLUMNS = ["min_count", "piece", "n"]
_INITIAL_SUFFIX_LENGTH = 128
_SAMPLES_PER_BORDER, _BORDER_LENGTH = 32, 16
# Approximate memory use of the piece set on each Python worker, as a multiple of the size of the piece count rows.
_SET_GROWTH = 2

_PieceCount = tuple[int, str, int]


def count_tokens(df: DataFrame, text: Column) -> DataFrame:
    """Count the occurrences (`n`) of each `token` produced by `tokenize_reversibly`."""
    return (
        df.select(explode(tokenize_reversibly(text)).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("n"))
    )


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_numpy(False).tolist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], names: Sequence[str] = _COLUMNS
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*chunk)), names) for chunk in batched(rows, 50_000)
    )


@dataclass
class _TrieNode:
    """A trie node on the path to the current suffix, with its accumulated count."""

    length: int
    count: int


def extract_pieces(
    suffixes: Iterable[tuple[str, int]], min_count: int, boundaries: Sequence[str] = ()
) -> Iterator[tuple[str, int, bool]]:
    """Yield pieces and their counts from sorted suffixes, then prefixes with residual counts, flagged as open.

    Open (unresolved) prefixes are single characters and prefixes of the partition `boundaries`, which may have more
    suffixes in other partitions.
    """
    stack, previous, residuals = [_TrieNode(0, 0)], "", Counter()
    boundary_prefixes = tuple(boundary[:2] for boundary in boundaries)
    for suffix, count in chain(suffixes, [("", 0)]):
        # Nodes below the branching point are complete: each becomes a piece or propagates its count to its parent.
        common_length = len(os.path.commonprefix((previous, suffix)))
        open_length = 1
        if previous.startswith(boundary_prefixes):
            open_length = max(
                len(os.path.commonprefix((previous, boundary)))
                for boundary in boundaries
            )
        while stack[-1].length > common_length:
            node = stack.pop()
            if stack[-1].length < common_length:
                stack.append(_TrieNode(common_length, 0))
            if node.length > open_length and node.count >= min_count:
                yield previous[: node.length], node.count, False
            elif stack[-1].length > open_length:
                stack[-1].count += node.count
            else:
                residuals[previous[: min(node.length, open_length)]] += node.count
        if len(suffix) > stack[-1].length:
            stack.append(_TrieNode(len(suffix), count))
        else:
            stack[-1].count += count
        previous = suffix
    yield from ((prefix, count, True) for prefix, count in residuals.items())


def _extract_pieces_by_range(
    suffixes: DataFrame, boundaries: Sequence[str]
) -> DataFrame:
    """Range-partition suffixes on `boundaries` and extract each partition's pieces and open prefixes (`is_open`)."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (min_count, bucket), group in groupby(
            chain.from_iterable(map(_rows, batches)), itemgetter(0, 3)
        ):
            rows = extract_pieces(
                map(itemgetter(1, 2), group),
                min_count,
                boundaries[max(bucket - 1, 0) : bucket + 1],
            )
            yield from _to_record_batches(
                ((min_count, *row) for row in rows), [*_COLUMNS, "is_open"]
            )

    ranges = suffixes.withColumn(
        "band", bucketize("piece", boundaries)
    ).repartitionById(len(boundaries) + 1, "band")
    return ranges.sortWithinPartitions("min_count", "piece").mapInArrow(
        extract_partition, f"{_SCHEMA}, is_open boolean"
    )


class _PieceTable(NamedTuple):
    """The current pieces as a DataFrame, plus the collected rows if they are small enough to broadcast."""

    table: DataFrame
    rows: list[_PieceCount] | None


def _count_suffixes(tokens: DataFrame, pieces: _PieceTable, max_len: int) -> DataFrame:
    """Return partially aggregated counts of suffixes starting at piece boundaries, truncated to `max_len`."""
    if pieces.rows is None:
        segmented = cut_by_join(tokens, pieces.table.drop("n"), ["min_count"])
        suffix = expr(
            f"explode(transform(cut, (_, i) -> left(array_join(slice(cut, i + 1, {max_len}), ''), {max_len})))"
        )
        return (
            segmented.withColumn("piece", suffix)
            .groupBy("min_count", "piece")
            .agg(F.sum("n").alias("n"))
        )
    vocabs = defaultdict(set)
    for min_count, piece, _ in pieces.rows:
        vocabs[min_count].add(piece)
    broadcast_vocabs = tokens.sparkSession.sparkContext.broadcast(
        {k: (v, max(map(len, v))) for k, v in vocabs.items()}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabs = broadcast_vocabs.value
        for batch in batches:
            counts = Counter()
            for min_count, token, n in _rows(batch):
                (vocab, max_piece_len), start = local_vocabs[min_count], 0
                for piece in longest_matches(token, vocab, vocab, max_piece_len):
                    counts[min_count, token[start : start + max_len]] += n
                    start += len(piece)
            yield from _to_record_batches((*key, n) for key, n in counts.items())

    return tokens.mapInArrow(count_partition, _SCHEMA)


class Trial(NamedTuple):
    """A minimum count and the resulting vocabulary size."""

    min_count: int
    size: int


class SubwordLearner:
    """Learns vocabularies from a table of token counts (`token`, `n`)."""

    def __init__(self, counts: DataFrame, iterations: int = 4):
        self._spark = counts.sparkSession
        self._iterations = iterations
        num_tasks = task_count(counts)
        tokens = counts.select(
            escape_token(col("token")).alias("token"), "n"
        ).repartition(num_tasks)
        self._tokens, (count, max_len) = materialize_with_metrics(
            tokens, F.count("*"), F.max(F.length("token"))
        )
        self._longest_token = max_len or 0
        characters = (
            self._tokens.select(explode(array_distinct(split("token", ""))))
            .distinct()
            .collect()
        )
        self._alphabet = {character for (character,) in characters}.union(
            *RESERVED, ESCAPE_CHARACTERS
        )
        sample = self._tokens.where(
            uniform(0, "border token", "token") * (count or 0)
            < num_tasks * _SAMPLES_PER_BORDER
        )
        start = (
            random_below(F.length("token"), 0, "border start", "token").cast("int") + 1
        )
        suffixes = sorted(
            suffix
            for (suffix,) in sample.select(
                substring("token", start, _BORDER_LENGTH)
            ).collect()
        )
        self._borders = sorted(
            {
                suffixes[len(suffixes) * i // num_tasks]
                for i in range(1, num_tasks)
                if suffixes
            }
        )

    def _learn(self, min_counts: Sequence[int]) -> DataFrame:
        """Return the learned pieces and their final counts for each minimum count."""
        min_count_expr = (
            f"explode(CAST({literal(min_counts)} AS array<bigint>)) AS min_count"
        )
        tokens = self._tokens.selectExpr(min_count_expr, "token", "n")
        alphabet = [
            (min_count, character, 0)
            for min_count in min_counts
            for character in self._alphabet
        ]
        pieces = _PieceTable(local_table(self._spark, alphabet, _SCHEMA), alphabet)
        for _ in range(self._iterations):
            pieces = self._next_pieces(tokens, pieces, alphabet)
        return pieces.table

    def _next_pieces(
        self, tokens: DataFrame, pieces: _PieceTable, alphabet: list[_PieceCount]
    ) -> _PieceTable:
        """Run one iteration, truncating suffixes to limit the data generated by very long tokens.

        If no substring at the length limit becomes a piece, no longer one can, and the result is exact. Otherwise the
        iteration is retried with a higher limit.
        """
        suffix_limit = _INITIAL_SUFFIX_LENGTH
        while True:
            result = _extract_pieces_by_range(
                _count_suffixes(tokens, pieces, suffix_limit), self._borders
            )
            result, (size, max_len) = materialize_with_metrics(
                result, F.sum(row_bytes(result)), F.max(F.length("piece"))
            )
            if suffix_limit >= self._longest_token or max_len < suffix_limit:
                break
            suffix_limit *= 8
        can_broadcast = (size or 0) * _SET_GROWTH <= broadcast_limit(self._spark)
        collected = list(
            _rows((result if can_broadcast else result.where("is_open")).toArrow())
        )
        open_groups = groupby(
            sorted(alphabet + [row[:3] for row in collected if row[3]]), itemgetter(0)
        )
        merged = [
            (k, *row[:2])
            for k, group in open_groups
            for row in extract_pieces(map(itemgetter(1, 2), group), k)
        ]
        table = (
            result.where("NOT is_open")
            .select(_COLUMNS)
            .union(local_table(self._spark, merged, _SCHEMA))
        )
        return _PieceTable(
            table,
            (
                merged + [row[:3] for row in collected if not row[3]]
                if can_broadcast
                else None
            ),
        )

    def _numbered(self, pieces: DataFrame, min_count: int) -> Subwords:
        ranked = number_rows(
            pieces.where(col("min_count") == min_count), [desc("n"), desc("piece")]
        ).rows
        reserved = local_table(
            self._spark, enumerate(RESERVED), "piece_id int, piece string"
        )
        return Subwords(
            reserved.union(
                ranked.selectExpr(f"int(position) + {len(RESERVED)}", "piece")
            )
        )

    def learn(self, min_count: int) -> Subwords:
        """Learn a vocabulary: reserved pieces first, then learned pieces and the alphabet by descending count."""
        return self._numbered(self._learn([min_count]), min_count)

    def _size_estimate(self, count_cap: int) -> Callable[[int], float]:
        """Return a function that estimates the vocabulary size for a minimum count.

        Each frequent token counts as one piece; the rest contribute about one piece per `min_count` occurrences.
        """
        histogram = self._tokens.groupBy(least("n", lit(count_cap))).count().collect()
        return lambda min_count: 1 + sum(
            num_tokens * min(n / min_count, 1) for n, num_tokens in histogram
        )

    def search(
        self, target: int, tolerance: int, low: int = 1, high: int = 1000
    ) -> tuple[Subwords, list[Trial]]:
        """Binary search the minimum count for a vocabulary size within `tolerance` of `target`.

        Returns the closest vocabulary and all trials. Counts on the predicted search path are trained as one batch.
        If an actual size changes the path, the new predicted path is trained, so the result is identical to that of a
        sequential search.
        """
        estimate, sizes, pieces_by_count = self._size_estimate(high), {}, {}

        def predict_size(min_count: int) -> float:
            if min_count in sizes:
                return sizes[min_count]
            nearest = min(sizes, key=lambda count: abs(count - min_count), default=None)
            return estimate(min_count) * (
                sizes[nearest] / estimate(nearest) if nearest else 1
            )

        while True:
            path = list(_bisect_min_count(predict_size, target, tolerance, low, high))
            pending = sorted(set(path) - set(sizes))
            if not pending:
                break
            pieces = self._learn(pending)
            sizes |= {
                count: size + len(RESERVED)
                for count, size in pieces.groupBy("min_count").count().collect()
            }
            pieces_by_count |= dict.fromkeys(pending, pieces)
        trials = [Trial(count, sizes[count]) for count in path]
        best_count = trials[closest_trial(trials, target)].min_count
        return self._numbered(pieces_by_count[best_count], best_count), trials


def closest_trial(trials: Sequence[Trial], target: int) -> int:
    """Return the index of the trial closest to the target size, preferring the first on ties."""
    return min(range(len(trials)), key=lambda i: abs(trials[i].size - target))


def _bisect_min_count(
    size_fn: Callable[[int], float], target: int, tolerance: int, low: int, high: int
) -> Iterator[int]:
    """Yield the minimum counts visited by a binary search. A higher count gives a smaller vocabulary."""
    while True:
        mid = (low + high) // 2
        yield mid
        size_diff = size_fn(mid) - target
        if abs(size_diff) < tolerance or low >= high or mid < 2:
            return
        low, high = (mid + 1, high) if size_diff > 0 else (low, mid - 1)
