"""Vectorized NumPy kernels for time series operations with no built-in Spark equivalent.

Each kernel takes a matrix with one equal-length series per row, so a task can process all its
economies in a few array operations.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_SLOPES_PER_BATCH = 4_000_000


def apply_by_length(
    kernel: Callable[..., np.ndarray], *columns: pd.Series
) -> pd.Series:
    """Apply a kernel to array columns, with one call per distinct array length."""
    lengths = columns[0].map(len).to_numpy()
    results = np.empty(len(lengths), dtype=object)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrices = [np.stack(column.to_numpy()[indices]) for column in columns]
        for index, result in zip(indices, kernel(*matrices)):
            results[index] = result
    return pd.Series(results)


def hodrick_prescott(series: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute the Hodrick-Prescott trend of each series.

    Solves ``(I + smoothing * D'D) trend = series``, where D is the second-difference operator.
    The matrix is pentadiagonal, so Gaussian elimination takes linear time and memory.
    """
    length = series.shape[1]
    if length < 3:
        return series
    # bands[t, d] is the entry in row t and column t + d; the matrix is symmetric.
    bands = np.zeros((length + 2, 3))
    bands[:, 0] = 1
    stencil = np.array([1.0, -2.0, 1.0])
    for offset, weight in enumerate(stencil):
        bands[offset : offset + length - 2, : 3 - offset] += (
            smoothing * weight * stencil[offset:]
        )

    trend = np.vstack([series.T, np.zeros((2, len(series)))])
    for t in range(length):
        for step in (1, 2):
            factor = bands[t, step] / bands[t, 0]
            bands[t + step, : 3 - step] -= factor * bands[t, step:]
            trend[t + step] -= factor * trend[t]
    for t in reversed(range(length)):
        trend[t] = (trend[t] - bands[t, 1:] @ trend[t + 1 : t + 3]) / bands[t, 0]
    return trend[:length].T


def theil_sen(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the Theil-Sen slope and intercept for each row.

    The slope is the median over all pairs of points with distinct x. Both are NaN if x is constant.
    """
    length = x.shape[1]
    num_pairs = length * (length - 1) // 2
    slopes = np.empty(len(x))
    batch_size = max(1, _MAX_SLOPES_PER_BATCH // num_pairs)
    for start in range(0, len(x), batch_size):
        rows = slice(start, start + batch_size)
        pairwise_slopes = np.full((len(x[rows]), num_pairs), np.nan)
        offset = 0
        for lag in range(1, length):
            dx = x[rows, lag:] - x[rows, :-lag]
            dy = y[rows, lag:] - y[rows, :-lag]
            np.divide(
                dy,
                dx,
                out=pairwise_slopes[:, offset : offset + length - lag],
                where=dx != 0,
            )
            offset += length - lag
        pairwise_slopes.sort(axis=1)
        valid_counts = np.count_nonzero(
            ~np.isnan(pairwise_slopes), axis=1, keepdims=True
        )
        median_indices = np.hstack([(valid_counts - 1) // 2, valid_counts // 2])
        slopes[rows] = np.take_along_axis(pairwise_slopes, median_indices, axis=1).mean(
            axis=1
        )
    return np.column_stack([slopes, np.median(y - slopes[:, None] * x, axis=1)])
