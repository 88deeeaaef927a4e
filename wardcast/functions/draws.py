"""Exact distributed sampling with replacement, with no coordination between tasks.

The population's index range is bisected recursively, and the number of draws in each left half is
a binomial variate. Every task seeds those variates identically, so each can compute the draws for
its own index range, and together they form one multinomial sample.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Sampling individual members is faster than a binomial per group up to this mean group size.
DIRECT_DRAW_GROUP_SIZE = 8


def make_rng(*seed_key: int) -> np.random.Generator:
    """Create a random generator seeded only by ``seed_key``."""
    return np.random.default_rng(
        [len(seed_key), *(int(part) % 2**64 for part in seed_key)]
    )


def count_draws_before(
    offset: int, population_size: int, n_draws: np.ndarray, seed_key: Sequence[int]
) -> np.ndarray:
    """Count, per resample, the draws that fall in the first ``offset`` members of the population."""
    low, high = 0, population_size
    n_before = np.zeros_like(n_draws)
    while low < offset < high:
        middle = (low + high) // 2
        n_left = make_rng(*seed_key, low, high).binomial(
            n_draws, (middle - low) / (high - low)
        )
        if offset < middle:
            high, n_draws = middle, n_left
        else:
            low = middle
            n_draws = n_draws - n_left
            n_before = n_before + n_left
    return n_before if offset == low else n_before + n_draws


def resample(
    group_sizes: np.ndarray,
    start: int,
    population_size: int,
    n_draws: np.ndarray,
    seed_key: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Resample one contiguous index range of the population.

    The range begins at ``start`` and consists of groups of ``group_sizes`` members. ``n_draws``
    holds each resample's total. Returns the number of draws before the range, and the draw counts
    per group as a resamples-by-groups matrix.
    """
    n_members = int(group_sizes.sum())
    n_before = count_draws_before(start, population_size, n_draws, seed_key)
    sample_sizes = (
        count_draws_before(start + n_members, population_size, n_draws, seed_key)
        - n_before
    )
    rng = make_rng(*seed_key, start)
    weights = np.zeros((len(n_draws), len(group_sizes)), np.int64)
    if n_members > DIRECT_DRAW_GROUP_SIZE * len(group_sizes):
        is_nonempty = group_sizes > 0
        weights[:, is_nonempty] = rng.multinomial(
            sample_sizes, group_sizes[is_nonempty] / n_members
        )
    elif n_members:
        group_idx = np.repeat(np.arange(len(group_sizes)), group_sizes)
        for row, sample_size in zip(weights, sample_sizes):
            row += np.bincount(
                group_idx[rng.integers(n_members, size=sample_size)], minlength=len(row)
            )
    return n_before, weights
