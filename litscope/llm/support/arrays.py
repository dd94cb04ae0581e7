"""NumPy utilities for runs and ranges. All ranges are half-open: ``[start, stop)``."""

from collections.abc import Iterable

import numpy as np


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    padded = np.concatenate(([False], mask, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[0::2], edges[1::2]


def ranges_to_mask(
    size: int, ranges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return a mask of length ``size`` marking the indices covered by any range.

    Ranges are given as ``(starts, stops)`` array pairs. Values within each array must be distinct.
    """
    deltas = np.zeros(size + 1, np.int32)
    for starts, stops in ranges:
        deltas[starts] += 1
        deltas[stops] -= 1
    return np.cumsum(deltas, out=deltas)[:-1] > 0


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated segments of the given sizes (an exclusive prefix sum)."""
    return np.cumsum(sizes) - sizes


def members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment sizes."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return segment_idx, np.arange(len(segment_idx)) - offsets(sizes)[segment_idx]
