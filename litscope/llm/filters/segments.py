"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The token range ``[start, stop)`` and its total score."""

    start: int
    stop: int
    score: float


class _Candidate(NamedTuple):
    start: int
    stop: int
    before: float
    """Cumulative score before the first token."""
    after: float
    lower: int
    """Index of the nearest candidate to the left that starts at a lower cumulative score, or -1 if there is none."""


def maximal_segments(
    hits: Iterable[tuple[int, float]], background: float = 0.0
) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, those to its left and right, ordered by position.

    ``hits`` contains token ``(position, score)`` pairs, ordered by position. Omitted tokens score ``background``,
    which must not be positive. Ties are broken in favour of the shorter segment.
    """
    candidates: list[_Candidate] = []
    hit_total = 0.0
    for n_hits, (position, score) in enumerate(hits):
        if score <= 0:
            hit_total += score
            continue
        start = position
        total_before = hit_total + (position - n_hits) * background
        total_after = total_before + score
        index = len(candidates) - 1
        hit_total += score
        while index >= 0:
            previous = candidates[index]
            if previous.before < total_before:
                if previous.after >= total_after:
                    break
                start = previous.start
                total_before = previous.before
                del candidates[index:]
            index = previous.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total_after, index)
        )
    return [
        Segment(candidate.start, candidate.stop, candidate.after - candidate.before)
        for candidate in candidates
    ]
