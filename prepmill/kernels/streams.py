"""Random number generation in tasks. Each row has its own stream, with a 64-bit seed Spark derives from its key."""

import numpy as np

from prepmill.kernels.lists import local_indices

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def make_rng(seed: int) -> np.random.Generator:
    """Create a random generator for a row that needs many samples."""
    return np.random.default_rng(int(seed) % (1 << 64))


def sample_indices(
    seed: int, population_size: int, count: int, distinct: bool = False
) -> np.ndarray:
    """Sample `count` integers uniformly from [0, `population_size`), or fewer if not enough are available."""
    if distinct or not population_size:
        return make_rng(seed).choice(
            population_size, min(count, population_size), replace=False
        )
    return make_rng(seed).integers(population_size, size=count)


def random_bits_at(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit word at index `counters` of each stream. The results can seed further streams."""
    state = (
        seeds.astype(np.uint64)
        + (np.atleast_1d(counters) + 1).astype(np.uint64) * _INCREMENT
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        state ^= state >> np.uint64(shift)
        state *= multiplier
    return state ^ (state >> np.uint64(31))


def sample_uniform(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return a matrix with `count` uniform doubles in [0, 1) per seed."""
    return (random_bits_at(seeds[:, None], np.arange(count)) >> np.uint64(11)).astype(
        np.int64
    ) * 2.0**-53


def sample_fair_binomial(seeds: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Sample from Binomial(n, 0.5) for each seed, where n is the corresponding entry of `trials`."""
    word_counts = -(-trials // 64)
    row_idx = np.repeat(np.arange(len(trials)), word_counts)
    word_idx = local_indices(word_counts)
    unused_bits = np.maximum(64 * (word_idx + 1) - trials[row_idx], 0).astype(np.uint64)
    successes = np.bitwise_count(
        random_bits_at(seeds[row_idx], word_idx) >> unused_bits
    )
    return np.bincount(row_idx, successes, len(trials)).astype(np.int64)
