"""Suffix-array deduplication: remove all occurrences of long repeated byte strings, found by merging BWT shards."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from litscope.llm.repeats import bwt
from litscope.llm.repeats.fragments import Span, slices_outside_spans, remove_repeats
from litscope.llm.repeats.winnowing import UnitCodec, Winnowing
from litscope.llm.support.arrays import members, offsets, is_run_start

# Just under 2^16 rows, so that each sort key holds three ranks and sorting a shard fits in the CPU cache.
_SHARD_BYTES = 60_000


def _byte_values(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.uint64)


def _match_repeated_windows(bucket: pa.Table, winnowing: Winnowing) -> np.ndarray:
    """Return whether each window occurs more than once, based on its interval in the merged BWT."""
    bodies = bucket["body"].to_pylist()
    n_windows = bucket["n_windows"].to_numpy()
    n_rows = n_windows + winnowing.length
    row_offsets = offsets(n_rows)
    starts = np.flatnonzero(is_run_start(row_offsets // _SHARD_BYTES))
    shards = [
        bwt.build_bwt_shard(bodies[start:stop])
        for start, stop in zip(starts, [*starts[1:], len(bodies)])
    ]
    interleave, lcp = bwt.merge(shards, winnowing.length)

    suffixes = np.concatenate(
        [offset + shard.suffixes for offset, shard in zip(row_offsets[starts], shards)]
    )[interleave]
    fragment_idx, byte_idx = members(n_rows)
    interval_ids = np.cumsum(lcp < winnowing.length)
    occurrences = np.bincount(
        interval_ids, bucket["copies"].to_numpy()[fragment_idx[suffixes]]
    )
    is_repeated = np.empty(len(suffixes), bool)
    is_repeated[suffixes] = (occurrences > 1)[interval_ids]
    return is_repeated[byte_idx < n_windows[fragment_idx]]


def _remove_byte_spans(whole_characters: bool, text: bytes, spans: list[Span]) -> bytes:
    segments = slices_outside_spans(text, spans)
    if whole_characters:
        segments = [segment.decode(errors="ignore").encode() for segment in segments]
    return b"".join(segments)


def dedup_suffixes(
    documents: DataFrame, min_bytes: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Remove all occurrences of every string of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    Matches are found in the original input, may overlap, and never cross document boundaries. The index is
    partitioned by anchor, so that identical strings are in the same partition. Each partition has a few shards with
    their own Burrows-Wheeler transforms. Merging these yields the longest common prefixes of adjacent suffixes,
    which identify the intervals of repeated strings.

    Returns one row per input row: ``document``, ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` of
    bytes, and the ``kept`` bytes. A span can split a multi-byte character; with ``whole_characters`` the rest of that
    character is also dropped from ``kept``. Null text is treated as empty. A duplicate row counts as another
    occurrence of its text.
    """
    winnowing = Winnowing(
        UnitCodec(bytes, bytes, _byte_values),
        length=min_bytes,
        seed=(min_bytes + 2) // 3,
    )
    result = remove_repeats(
        documents,
        winnowing,
        _match_repeated_windows,
        partial(_remove_byte_spans, whole_characters),
    )
    return result.withColumnRenamed("n_units", "n_bytes")
