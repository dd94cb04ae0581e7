"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints guaranteed to detect every long repeat.

A text is a sequence of units. A *window* is ``length`` consecutive units and a *seed* is a shorter run (a k-gram).
Each window selects its seed with the minimum hash, the leftmost on a tie. That hash is its fingerprint, or *anchor*.
The selection depends only on the window's content, so identical windows select the same seed at the same offset.

A *short window* has fewer than ``length`` units but at least ``min_bytes`` bytes. It serves as its own seed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import xxhash

from litscope.llm.support.arrays import is_run_start

# Long texts are winnowed in blocks of this many windows to bound the size of temporary arrays.
BLOCK_WINDOWS = 2**16

# A seed's position in its block replaces the low bits of its hash, so that the minimum also gives the argmin.
_POSITION_MASK = np.uint64(2**20 - 1)
# 2^64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TIGHTENING = 8


def hash_each(units: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each unit."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))


class UnitCodec(NamedTuple):
    """Functions to split text into units, join units back into text, and encode units as 64-bit integers."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray] = hash_each


class SeedSelections(NamedTuple):
    """Selected seeds as parallel arrays: all windows starting in ``[start, stop)`` select the seed at ``seed_at``."""

    anchor: np.ndarray
    seed_at: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that widen a sliding aggregate from 1 to ``width`` values; the last step may overlap."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _sliding_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    for shift in _doubling_shifts(width):
        codes = codes[:-shift] * _multiplier_power(shift) + codes[shift:]
    return (codes ^ codes >> np.uint64(32)) * _multiplier_power(1)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


@cache
def _multiplier_power(exponent: int) -> np.uint64:
    return np.uint64(pow(_HASH_MULTIPLIER, exponent, 2**64))


@dataclass(frozen=True)
class Winnowing:
    """Winnowing over ``length``-unit windows with ``seed``-unit seeds. Setting ``min_bytes`` enables short windows."""

    units: UnitCodec
    length: int
    seed: int
    min_bytes: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.seed <= self.length <= BLOCK_WINDOWS:
            raise ValueError(
                f"Expected 1 <= seed <= length <= {BLOCK_WINDOWS}, got {self.seed} and {self.length}."
            )

    @property
    def reach(self) -> int:
        """The number of units in a window that are outside its seed, counting both sides."""
        return self.length - self.seed

    def tightened(self) -> "Winnowing":
        """Return a copy with longer, more selective seeds and no short windows.

        After a few iterations, the seed covers the entire window.
        """
        return replace(
            self, seed=self.length - self.reach // _TIGHTENING, min_bytes=None
        )

    def picks(
        self, units: Sequence, anchors: Sequence[int] | None = None
    ) -> Iterator[SeedSelections]:
        """Yield the seed selections for each block of windows, optionally filtered to the given ``anchors``."""
        sorted_anchors = None if anchors is None else np.sort(anchors)
        for offset in range(0, len(units) - self.length + 1, BLOCK_WINDOWS):
            seeds = self._block(units, offset)
            if sorted_anchors is not None:
                mask = (
                    sorted_anchors.take(
                        sorted_anchors.searchsorted(seeds.anchor), mode="clip"
                    )
                    == seeds.anchor
                )
                seeds = SeedSelections(*(column[mask] for column in seeds))
            yield seeds

    def short_windows(self, units: Sequence) -> Iterator[tuple[int, int, int]]:
        """Yield ``(anchor, start, stop)`` for runs with fewer than ``length`` units and at least ``min_bytes`` bytes.

        A run that still qualifies whichever end is trimmed is skipped, as it repeats only where both sub-runs do.
        """
        if self.min_bytes is None:
            return
        offsets = [0, *accumulate(map(len, units))]
        for width in range(1, self.length):
            for start, stop in enumerate(range(width, len(offsets))):
                trimmed_bytes = min(
                    offsets[stop - 1] - offsets[start],
                    offsets[stop] - offsets[start + 1],
                )
                if offsets[stop] - offsets[start] >= self.min_bytes and (
                    width == 1 or trimmed_bytes < self.min_bytes
                ):
                    yield xxhash.xxh3_64_intdigest(
                        self.units.join(units[start:stop])
                    ) - 2**63, start, stop

    def _block(self, units: Sequence, offset: int) -> SeedSelections:
        codes = self.units.codes(
            units[offset : offset + BLOCK_WINDOWS + self.length - 1]
        )
        hashes = _sliding_hashes(codes, self.seed)
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minima(packed_keys, self.reach + 1)
        (start,) = is_run_start(minima).nonzero()
        seed_at = (minima[start] & _POSITION_MASK).view(np.int64)
        stop = np.concatenate((start[1:], [len(minima)]))
        return SeedSelections(
            hashes.view(np.int64)[seed_at],
            offset + seed_at,
            offset + start,
            offset + stop,
        )
