"""Bidirectional match extension, vectorised over all occurrences of a seed.

Comparing every occurrence with the first would miss matches between later ones, and comparing all pairs is
quadratic. Instead, occurrences are sorted by their right context, which places each next to its longest match
in that direction. They are then extended to the left one unit at a time; a stable sort separates mismatches
while preserving that order. Adjacent occurrences share a window if their left and right extensions together cover it.
"""

import numpy as np
import pyarrow as pa

from litscope.llm.repeats.winnowing import Winnowing
from litscope.llm.support.arrays import members, is_run_start


def _align_fragments(bucket: pa.Table, winnowing: Winnowing) -> np.ndarray:
    """Return one row of unit ids per fragment, with seeds aligned at column ``reach``. Padding is unique per row."""
    units = pa.array(
        [winnowing.units.split(body) for body in bucket["body"].to_pylist()],
        pa.list_(pa.binary()),
    )
    fragment_idx, unit_idx = members(units.value_lengths().to_numpy())
    padding = -1 - np.arange(len(units))
    aligned = np.repeat(padding[:, None], winnowing.length + winnowing.reach, axis=1)
    column_idx = unit_idx + winnowing.reach - bucket["seed_at"].to_numpy()[fragment_idx]
    aligned[fragment_idx, column_idx] = (
        units.flatten().dictionary_encode().indices.to_numpy()
    )
    return aligned


def _first_occurrence_ranks(bucket: pa.Table) -> np.ndarray:
    """Rank fragments by the corpus position of the seed in their first occurrence."""
    doc_id, variant, start, seed_at = (
        bucket[name].to_numpy() for name in ("id", "variant", "start", "seed_at")
    )
    return np.argsort(np.lexsort((start + seed_at, variant, doc_id)))


def match_earlier(bucket: pa.Table, winnowing: Winnowing) -> np.ndarray:
    """Return whether each window of each fragment also occurs earlier in the corpus."""
    reach = winnowing.reach
    units = _align_fragments(bucket, winnowing)
    ranks = _first_occurrence_ranks(bucket)
    order = np.lexsort(units[:, reach:].T[::-1])
    left_group_ids = np.zeros(len(order), np.int64)
    is_duplicate = np.zeros((len(order), reach + 1), bool)
    for n_left in range(reach + 1):
        unit = units[order, reach - n_left]
        permutation = np.lexsort((unit, left_group_ids))
        order = order[permutation]
        is_group_start = is_run_start(left_group_ids) | is_run_start(unit[permutation])
        left_group_ids = np.cumsum(is_group_start)
        right_context = units[order, reach : reach + winnowing.length - n_left]
        is_group_start[1:] |= (right_context[1:] != right_context[:-1]).any(axis=1)
        min_ranks = np.minimum.reduceat(ranks[order], np.flatnonzero(is_group_start))
        is_duplicate[order, n_left] = (
            ranks[order] > min_ranks[np.cumsum(is_group_start) - 1]
        )
    fragment_idx, window_idx = members(bucket["n_windows"].to_numpy())
    return is_duplicate[
        fragment_idx, bucket["seed_at"].to_numpy()[fragment_idx] - window_idx
    ]
