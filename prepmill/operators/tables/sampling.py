"""Deterministic sampling. A row's random value depends only on the seed and the `key` columns that identify it.

Samplers that can select a row more than once return it once with a `copies` count; use `expand_copies` to replicate it.
"""

import random
from collections.abc import Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_if, explode, expr, lit, when

from prepmill.functions.columns import named
from prepmill.functions.draws import poisson, random_below, random_bits, uniform
from prepmill.operators.lookups import join_lookup
from prepmill.operators.ordering import group_key, number_rows, rank_within_groups
from prepmill.operators.tables.splitting import bottom_k_predicate
from prepmill.workspace import materialize

MAX_CELL_BUDGET = 10_000_000


def expand_copies(sample: DataFrame) -> DataFrame:
    """Replicate each sampled row `copies` times."""
    return sample.withColumn(
        "copies", explode(array_repeat(lit(1), col("copies")))
    ).drop("copies")


def _filter_by_copy_count(
    df: DataFrame, random_value: Column, copies: Column
) -> DataFrame:
    """Keep rows where `copies`, an expression over the uniform random column `_draw`, is positive."""
    return (
        df.withColumn("_draw", random_value)
        .withColumn("copies", copies.cast("int"))
        .where("copies > 0")
        .drop("_draw")
    )


def sample_fraction(
    df: DataFrame,
    key: Sequence[str],
    fraction: float,
    replacement: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Sample each row independently, so every stratum of every column has the same expected sampling rate."""
    copies = poisson("_draw", fraction) if replacement else col("_draw") < fraction
    return _filter_by_copy_count(
        df, uniform(seed, f"fraction {replacement}", *key), copies
    )


def sample_to_budget(
    df: DataFrame, key: Sequence[str], cell_budget: int, mode: str, seed: int = 0
) -> DataFrame:
    """Downsample to a cell budget by taking the first rows by `key` (`limit`) or sampling with replacement (`random`).

    The budget is capped at `MAX_CELL_BUDGET`. Any other mode keeps all rows.
    """
    row_budget = min(cell_budget, MAX_CELL_BUDGET) // len(df.columns)
    if mode == "random" and (row_count := df.count()) > row_budget:
        return sample_fraction(
            df, key, row_budget / row_count, replacement=True, seed=seed
        )
    return (df.orderBy(*key).limit(row_budget) if mode == "limit" else df).withColumn(
        "copies", lit(1)
    )


def sample_systematically(
    df: DataFrame, order_by: Sequence[str], count: int, seed: int = 0
) -> DataFrame:
    """Return exactly `count` evenly spaced rows from a random start, with their `sample_no` and `position`."""
    numbered_df, row_count = number_rows(df, order_by)
    if not 0 < count <= row_count:
        raise ValueError(f"cannot take {count} of {row_count} rows")
    step = row_count // count
    offset = f"(position - {random.Random(seed).randrange(step)})"
    sampled_df = numbered_df.where(
        f"{offset} BETWEEN 0 AND {(count - 1) * step} AND {offset} % {step} = 0"
    )
    return sampled_df.selectExpr(f"{offset} div {step} AS sample_no", "*")


def _ceil_sample_size(fraction: float, size_col: str) -> Column:
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    return expr(
        f"({size_col} * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


class StratifiedSampler:
    """Draws exact-size stratified samples by ranking the rows of each stratum in random order."""

    def __init__(
        self, df: DataFrame, by: Sequence[str], key: Sequence[str], seed: int = 0
    ):
        self._by, self._key, self._seed = by, key, seed
        hashed_df = df.withColumn("_draw", random_bits(seed, "strata", *key))
        self._ranked = materialize(
            rank_within_groups(hashed_df, by, ["_draw", *key]).drop("_draw")
        )

    def sample(self, size: int | float, replacement: bool = False) -> DataFrame:
        """Sample each stratum: up to `size` rows for an integer, or that fraction (rounded up) for a float."""
        quota = (
            lit(size)
            if isinstance(size, int)
            else _ceil_sample_size(size, "group_size")
        )
        quota_df = self._ranked.where(col("position") < quota)
        if not replacement:
            return quota_df.withColumn("copies", lit(1)).drop("position", "group_size")
        # Generate one draw per row within the quota, so a skewed stratum's draws are as distributed as its rows.
        stratum = group_key(self._by).alias("_stratum")
        random_position = random_below(
            col("group_size"), self._seed, "strata again", *self._key
        ).alias("position")
        copy_counts = quota_df.groupBy(stratum, random_position).agg(
            F.count("*").cast("int").alias("copies")
        )
        sampled_df = self._ranked.select("*", stratum).join(
            copy_counts, ["_stratum", "position"]
        )
        return sampled_df.drop("_stratum", "position", "group_size")


def sample_groups(
    df: DataFrame, by: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Return all rows of an exact `fraction` of the groups, rounded up. Rows are filtered without a shuffle."""
    group_hash = random_bits(
        seed,
        "groups",
        *(part for name in by for part in (named(name).isNull(), named(name))),
    )
    groups = materialize(df.select(*map(named, by)).distinct())
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    return df.where(
        bottom_k_predicate(
            groups, group_hash, lambda group_count: -(-group_count * ratio // 1)
        )
    )


def rebalance(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    classes: tuple[Any, Any],
    method: str,
    seed: int = 0,
) -> DataFrame:
    """Balance two classes in expectation by oversampling the minority (`up`) or undersampling the majority (`down`).

    Rows of other classes are kept once, and rows with a null label are dropped.
    """
    if method not in ("up", "down"):
        raise ValueError(f"unknown method {method!r}")
    class_counts = df.agg(
        *(count_if(named(label) == value) for value in classes)
    ).collect()[0]
    (minority_count, minority), (majority_count, majority) = sorted(
        zip(class_counts, classes)
    )
    if minority_count in (0, majority_count):
        copies = lit(1)
    elif method == "up":
        copies = when(
            named(label) == minority, poisson("_draw", majority_count / minority_count)
        ).otherwise(1)
    else:
        copies = (named(label) != majority) | (
            col("_draw") < minority_count / majority_count
        )
    return _filter_by_copy_count(
        df.where(named(label).isNotNull()),
        uniform(seed, f"rebalance {method}", *key),
        copies,
    )


def filter_groups_by_size(
    df: DataFrame, by: Sequence[str], min_size: int, max_size: int | None = None
) -> DataFrame:
    """Keep groups whose row count is within the inclusive bounds. Rows with a null in `by` are dropped."""
    size = col("_size")
    group_sizes = df.groupBy(*map(named, by)).agg(F.count("*").alias("_size"))
    valid_keys = group_sizes.where(
        size >= min_size if max_size is None else size.between(min_size, max_size)
    ).drop("_size")
    return join_lookup(df, materialize(valid_keys), by, "left_semi").select(
        *map(named, df.columns)
    )
