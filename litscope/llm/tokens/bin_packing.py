"""Vector bin packing using the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011)."""

import numpy as np


def pack_vectors(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Assign every row of ``demands`` to a bin, so that no bin exceeds ``capacity`` in any dimension.

    Bins are filled one at a time. Among the items that still fit, each step selects the one whose demand has the
    largest dot product with the remaining capacity, breaking ties by lowest index. This favours large items that use
    the dimensions with the most free capacity. Dimensions are normalised by capacity and weighted by total demand,
    so that the scarcest has the highest weight.
    """
    if (demands > capacity).any():
        raise ValueError("An item exceeds the capacity of a bin.")
    normalised = demands / capacity
    weighted = normalised * normalised.sum(axis=0) / capacity
    pending = demands.T.copy()
    bins: list[list[int]] = []
    remaining_capacity = np.full_like(capacity, -1)
    for _ in range(len(demands)):
        fits = (pending <= remaining_capacity[:, None]).all(axis=0)
        if not fits.any():
            bins.append([])
            remaining_capacity = capacity
            fits = pending[0] <= capacity[0]
        best_item = int(np.argmax(np.where(fits, weighted @ remaining_capacity, -1)))
        bins[-1].append(best_item)
        remaining_capacity = remaining_capacity - demands[best_item]
        pending[0, best_item] = capacity[0] + 1
    return bins
