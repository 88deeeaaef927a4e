"""Candidate cut points for histogram splits, from a mergeable quantile sketch of all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardcast.models.trees import midpoint

_compress_sketch = 256


def _bin_boundaries(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compress a large sketch to its minimum, maximum, quantiles and their predecessors.

    The counts of dropped values are merged into the next retained value.
    """
    if len(values) <= 2 * _compress_sketch:
        return values, counts
    cum_counts = counts.cumsum()
    quantile_idx = cum_counts.searchsorted(
        np.linspace(0, cum_counts[-1], _compress_sketch)
    )
    retained_idx = np.union1d(quantile_idx, np.maximum(quantile_idx - 1, 0))
    return values[retained_idx], np.diff(cum_counts[retained_idx], prepend=0)


def _boundaries(counts: np.ndarray, bins: int) -> np.ndarray:
    """Return the indices to cut after for equal-frequency bins, isolating very frequent values."""
    if len(counts) <= bins:
        return np.arange(len(counts) - 1)
    # Cap weights at twice the bin size, so a frequent value gets a cut on each side and no more.
    weights = counts
    for _ in range(bins):
        weights = np.minimum(counts, 2 * weights.sum() / bins)
    centres = weights.cumsum() - weights / 2
    upper_idx = np.unique(
        centres.searchsorted(weights.sum() * (np.arange(1, bins) / bins))
    )
    return np.unique(upper_idx.clip(1, len(counts) - 1)) - 1


@dataclass(frozen=True)
class ValueSketch:
    """A mergeable quantile sketch holding sorted values and row counts for each feature.

    Each count covers the interval (previous value, value]. The sketch is exact for low-cardinality
    features and always includes the minimum and maximum.
    """

    features: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, x: np.ndarray) -> ValueSketch:
        """Build a sketch from a rows-by-features matrix."""
        return cls(
            [_bin_boundaries(*np.unique(column, return_counts=True)) for column in x.T]
        )

    def __add__(self, other: ValueSketch) -> ValueSketch:
        merged = []
        for left, right in zip(self.features, other.features):
            values, inverse = np.unique(
                np.append(left[0], right[0]), return_inverse=True
            )
            merged.append(
                _bin_boundaries(
                    values, np.bincount(inverse, np.append(left[1], right[1]))
                )
            )
        return ValueSketch(merged)

    def __radd__(self, zero: int) -> ValueSketch:
        return self

    def cut_points(self, bins: int) -> np.ndarray:
        """Return ``bins - 1`` ascending cut points per feature, padded with infinity."""
        cuts = np.full((len(self.features), bins - 1), np.inf)
        for feature_cuts, (values, counts) in zip(cuts, self.features):
            lower_idx = _boundaries(counts, bins)
            feature_cuts[: len(lower_idx)] = midpoint(
                values[lower_idx], values[lower_idx + 1]
            )
            # The next entry may also cover smaller values, so cut exactly at a frequent value.
            is_frequent = (counts[lower_idx] * bins > counts.sum()) & (
                len(values) > bins
            )
            feature_cuts[: len(lower_idx)][is_frequent] = values[lower_idx[is_frequent]]
        return cuts


def to_bins(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return a features-by-rows matrix of bin indices (the number of cuts below each value)."""
    return np.array(
        [feature_cuts.searchsorted(values) for feature_cuts, values in zip(cuts, x.T)],
        np.uint8,
    )
