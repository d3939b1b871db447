"""Deterministic random values derived from a seed and a row key.

Unlike `rand`, they are stable across repartitioning and task retries. `salt` keeps the values of different steps
independent even when they share a seed.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, shiftrightunsigned, xxhash64

from prepmill.functions.buckets import bucketize


def random_bits(seed: int, salt: str, *key: Column | str) -> Column:
    """Return 64 random bits as a signed integer."""
    return xxhash64(xxhash64(lit(f"{salt}:{seed}"), *key))


def uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key), 11) / float(1 << 53)


def share_below(bits: Column) -> Column:
    """Return the fraction of possible `random_bits` values less than `bits`, in [0, 1)."""
    return shiftright(bits, 11) / float(1 << 53) + 0.5


def random_below(
    bound: Column | int, seed: int, salt: str, *key: Column | str
) -> Column:
    """Return a random integer in [0, bound)."""
    return pmod(random_bits(seed, salt, *key), lit(bound))


def random_int_excluding(
    excluded: Column, bound: int, seed: int, salt: str, *key: Column | str
) -> Column:
    """Return a random integer in [0, bound) other than `excluded`, unless it is the only possible value."""
    return (excluded + 1 + random_below(max(bound - 1, 1), seed, salt, *key)) % max(
        bound, 1
    )


def poisson(uniform_col: str, mean: float) -> Column:
    """Convert the uniform samples in `uniform_col` to Poisson counts using inverse transform sampling."""
    if mean <= 0:
        return lit(0)
    margin = 9 * math.sqrt(mean) + 12
    min_count = max(0, int(mean - margin))
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(min_count, int(mean + margin))
    )
    return bucketize(uniform_col, list(accumulate(pmf))) + min_count
