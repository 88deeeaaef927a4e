"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work arrays of about this many doubles stay in a core's cache.
CACHE_CELLS = 1 << 16


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equally long lists as matrix rows; null elements become NaN."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Turn each matrix row into one list."""
    return to_ragged_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def to_ragged_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_batch_slices(
    count: int, width: int, cells: int = CACHE_CELLS
) -> Iterator[slice]:
    """Cover ``count`` rows of ``width`` values with slices of about ``cells`` values."""
    step = max(1, cells // max(width, 1))
    return (slice(start, min(start + step, count)) for start in range(0, count, step))


def index_within_run(keys: np.ndarray) -> np.ndarray:
    """Number the elements of each run of equal, sorted keys from 0."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def logistic(margin: np.ndarray) -> np.ndarray:
    """The logistic function; an overflowing exponential rightly gives 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def steady_product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply so that equal rows give bit-equal results wherever they stand in a batch.

    BLAS rounds the rows at the edge of a tile differently, which would break ties between scores.
    """
    return np.einsum("ij,j...->i...", np.ascontiguousarray(rows), weights)
