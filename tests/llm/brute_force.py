"""Brute-force reference implementations used to verify the operators."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

import xxhash


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def _windows(tokens: Sequence, length: int) -> list:
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def _coverage_mask(size: int, starts: list[int], length: int) -> list[bool]:
    flags = [False] * size
    for start in starts:
        flags[start : start + length] = [True] * length
    return flags


def later_repeats(texts: Sequence[Sequence], length: int) -> list[list[bool]]:
    """Scan the texts in order and flag each token covered by a previously seen window."""
    seen, masks = set(), []
    for tokens in texts:
        starts = []
        for start, window in enumerate(_windows(tokens, length)):
            if window in seen:
                starts.append(start)
            seen.add(window)
        masks.append(_coverage_mask(len(tokens), starts, length))
    return masks


def mark_repeated_spans(
    texts: Sequence[Sequence[bytes]], length: int, min_bytes: int
) -> list[list[bool]]:
    """Scan the texts in order and flag previously seen spans of at least ``length`` tokens or ``min_bytes`` bytes."""
    seen, masks = set(), later_repeats(texts, length)
    for tokens, flags in zip(texts, masks):
        for width in range(1, length):
            for start, window in enumerate(_windows(tokens, width)):
                if window in seen and sum(map(len, window)) >= min_bytes:
                    flags[start : start + width] = [True] * width
                seen.add(window)
    return masks


def all_repeats(texts: Sequence[Sequence], length: int) -> list[list[bool]]:
    """Flag each token covered by a window that occurs more than once."""
    counts = Counter(window for tokens in texts for window in _windows(tokens, length))
    return [
        _coverage_mask(
            len(tokens),
            [
                i
                for i, window in enumerate(_windows(tokens, length))
                if counts[window] > 1
            ],
            length,
        )
        for tokens in texts
    ]


def spans(flags: Sequence[bool]) -> list[tuple[int, int]]:
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *flags], [*flags, False]))
        if prev != curr
    ]
    return list(zip(boundaries[0::2], boundaries[1::2]))


def without(tokens: Sequence, flags: Sequence[bool]) -> list:
    return [token for token, is_flagged in zip(tokens, flags) if not is_flagged]


def simhash(text: str | None) -> int:
    words = as_bytes(text).lower().split()
    shingles = _windows(words, 3) or ([words] if words else [])
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints: Mapping[int, int], max_distance: int) -> dict[int, int]:
    """Map each key to its connected component's smallest key, linking at Hamming distance <= ``max_distance``."""
    roots = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in roots:
                roots[key], curr = root, fingerprints[key]
                stack += (
                    other
                    for other, value in fingerprints.items()
                    if (value ^ curr).bit_count() <= max_distance
                )
    return roots


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = as_bytes(text).split()
    lines = [line for line in as_bytes(text).split(b"\n") if line.split()]
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        sum(all_repeats([words], 3)[0]),
    )


def jensen_shannon(p_dist: Sequence[float], q_dist: Sequence[float]) -> float:
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    mixture = [(p + q) / 2 for p, q in zip(p_dist, q_dist)]
    return math.sqrt(abs(entropy(mixture) - (entropy(p_dist) + entropy(q_dist)) / 2))


def maximal_segments(
    scores: Sequence[float], offset: int = 0
) -> list[tuple[int, int, float]]:
    """Find the shortest maximum-sum segment, then recurse on either side of it."""
    ranges = [
        (start, stop)
        for start in range(len(scores))
        for stop in range(start + 1, len(scores) + 1)
    ]
    if max(scores, default=0) <= 0:
        return []
    start, stop = max(
        ranges,
        key=lambda bounds: (sum(scores[bounds[0] : bounds[1]]), bounds[0] - bounds[1]),
    )
    best = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *maximal_segments(scores[:start], offset),
        best,
        *maximal_segments(scores[stop:], offset + stop),
    ]
