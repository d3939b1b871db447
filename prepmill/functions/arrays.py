"""Array column expressions: padding, indicator vectors, softmax and n-grams."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_repeat,
    arrays_overlap,
    call_function,
    concat,
    exp,
    expr,
    flatten,
    get,
    greatest,
    lit,
    log,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from prepmill.functions.columns import literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def pad_array(
    values: Column, length: int, pad_value: int | float = 0, left: bool = False
) -> Column:
    """Pad an array of at most `length` elements to that length."""
    padding = array_repeat(lit(pad_value), length - F.size(values))
    return concat(padding, values) if left else concat(values, padding)


def take_last(values: Column, length: int) -> Column:
    return F.slice(values, greatest(F.size(values) - (length - 1), lit(1)), length)


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode `index` as a vector of length `size`. An index equal to `size` yields all zeros."""
    zero = lit(0)
    indicators = concat(
        array_repeat(zero, index), F.array(lit(1)), array_repeat(zero, size - index)
    )
    return F.slice(indicators, 1, size)


def multi_hot(
    tags: Column, names: Sequence[str], aliases: Mapping[str, str] | None = None
) -> Column:
    """Return a 0/1 indicator per name, set if `tags` contains the name or an alias. A null array yields all zeros."""
    synonyms = [
        [name, *(alias for alias, target in (aliases or {}).items() if target == name)]
        for name in names
    ]

    def encode(row_tags: Column) -> Column:
        return transform(
            expr(literal(synonyms)),
            lambda s: when(arrays_overlap(row_tags, s), 1).otherwise(0),
        )

    return let(tags, encode)


def total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride at each step limits long arrays to O(n log n) work."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(F.size(array), lit(1)) + 0.5).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def dot(left: Column, right: Column) -> Column:
    return total(zip_with(left, right, lambda a, b: a.cast("double") * b))


def log_sum_exp(logits: Column) -> Column:
    """Compute the log of the softmax normalizer, shifting by the largest logit to avoid overflow."""
    return let(
        array_max(logits),
        lambda max_: max_ + log(total(transform(logits, lambda x: exp(x - max_)))),
    )


def softmax(logits: Column) -> Column:
    """Convert logits to probabilities. Numerically stable for large logits."""
    shifted_exps = let(
        array_max(logits), lambda max_: transform(logits, lambda x: exp(x - max_))
    )
    return let(
        shifted_exps,
        lambda exps: let(
            total(exps), lambda exp_sum: transform(exps, lambda x: x / exp_sum)
        ),
    )


def top_k_indices(scores: Column, k: int) -> Column:
    """Return the zero-based indices of the top `k` scores, highest score first, breaking ties by lowest index."""
    ranked = sort_array(
        transform(scores, lambda score, i: struct((-score).alias("key"), i.alias("at")))
    )
    return F.slice(ranked, 1, k)["at"]


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the first occurrence of the highest score."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def rank_of(scores: Column, index: Column) -> Column:
    """Return the zero-based descending rank of the score at `index`, breaking ties by lowest index."""
    target = get(scores, index)
    return F.size(
        F.filter(
            scores,
            lambda score, i: (score > target) | ((score == target) & (i < index)),
        )
    )


def ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-separated strings."""
    if n == 1:
        return words
    starts = F.slice(words, 1, greatest(F.size(words) - (n - 1), lit(0)))
    return transform(starts, lambda _, i: array_join(F.slice(words, i + 1, n), " "))


def multiset_intersection_size(left: Column, right: Column) -> Column:
    """Count the elements common to two arrays, with multiplicity, using a sorted merge."""

    def make_state(i: Column, j: Column, match_count: Column) -> Column:
        return struct(i.alias("i"), j.alias("j"), match_count.alias("shared"))

    def merge(arrays: Column) -> Column:
        def step(acc: Column, _: Column) -> Column:
            a = get(arrays[0], acc["i"])
            b = get(arrays[1], acc["j"])
            next_state = make_state(
                acc["i"] + (a <= b).cast("int"),
                acc["j"] + (a >= b).cast("int"),
                acc["shared"] + (a == b).cast("int"),
            )
            return when(a.isNull() | b.isNull(), acc).otherwise(next_state)

        return aggregate(flatten(arrays), make_state(lit(0), lit(0), lit(0)), step)[
            "shared"
        ]

    def is_distinct(values: Column) -> Column:
        return F.size(array_distinct(values)) == F.size(values)

    def count_common(arrays: Column) -> Column:
        merge_count = let(transform(arrays, lambda values: sort_array(values)), merge)
        either_distinct = is_distinct(arrays[0]) | is_distinct(arrays[1])
        return when(
            either_distinct, F.size(array_intersect(arrays[0], arrays[1]))
        ).otherwise(merge_count)

    return let(F.array(left, right), count_common)
