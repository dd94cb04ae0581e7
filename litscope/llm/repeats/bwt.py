"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and computes longest common prefix (LCP) lengths as a by-product, as in
Egidi and Manzini (2017). Every string has a unique terminator, which sorts before all bytes and matches nothing.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from litscope.llm.support.arrays import offsets, is_run_start

# A position and at least two ranks must fit into one 64-bit sort key.
MAX_SHARD_ROWS = 2**20


class Shard(NamedTuple):
    """The suffix array and BWT of a string collection, with one row per suffix in sorted order."""

    suffixes: np.ndarray
    """The suffix's start offset in the concatenated strings, including terminators."""
    bwt: np.ndarray
    """The byte preceding the suffix."""
    whole: np.ndarray
    """Whether the suffix is an entire string and therefore has no preceding byte."""

    def step_back(self, row_offset: int) -> np.ndarray:
        """Return the LF mapping: the row of the suffix one byte longer, plus ``row_offset``, or -1 if there is none."""
        rows = np.flatnonzero(~self.whole)
        lf = np.full(len(self.bwt), -1)
        lf[rows[np.argsort(self.bwt[rows], kind="stable")]] = row_offset + np.arange(
            len(lf) - len(rows), len(lf)
        )
        return lf


def _suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalised prefix doubling, packing as many ranks as fit into each sort key."""
    size, depth = len(ranks), 1
    positions = np.arange(size, dtype=np.uint64)
    position_bits = size.bit_length()
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for shift in range(depth, ranks_per_key * depth, depth):
            keys <<= np.uint64(rank_bits)
            keys[:-shift] |= ranks[shift:]
        keys = np.sort(keys << np.uint64(position_bits) | positions)
        order = keys.view(np.int64) & (2**position_bits - 1)
        is_new_rank = is_run_start(keys >> np.uint64(position_bits))
        if is_new_rank.all():
            return order
        ranks[order] = np.cumsum(is_new_rank, dtype=np.uint64)
        depth *= ranks_per_key


def build_bwt_shard(strings: Sequence[bytes]) -> Shard:
    """Build the suffix array and BWT of a small collection of strings."""
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    if len(text) > MAX_SHARD_ROWS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_ROWS} bytes.")
    ends = np.cumsum([len(string) + 1 for string in strings]) - 1
    symbols = text.astype(np.uint64) + np.uint64(len(ends))
    symbols[ends] = np.arange(len(ends))
    is_terminator = symbols < len(ends)
    suffixes = _suffix_array(symbols)
    return Shard(suffixes, text[suffixes - 1], is_terminator[suffixes - 1])


def merge(shards: Sequence[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' suffixes in order of their first ``depth`` bytes, using only the BWTs.

    Returns the global row indices in merged order, and each row's LCP length with the previous row, capped at
    ``depth``.

    Before pass h, the interleave consists of blocks of rows that share an h-byte prefix. The pass stably sorts rows
    by their preceding byte and applies the LF mapping, which orders the resulting rows by h + 1 bytes. A block can
    split only if the block that maps to it has just split, so each pass visits only those blocks, and long repeats
    cost no more than other text.
    """
    bwt = np.concatenate([shard.bwt for shard in shards])
    row_offsets = offsets(np.array([len(shard.bwt) for shard in shards]))
    lf = np.concatenate(
        [shard.step_back(row_offset) for shard, row_offset in zip(shards, row_offsets)]
    )

    # Encoding only the bytes in use, with 0 reserved for "no byte", usually keeps each symbol within one byte.
    symbol_codes = np.cumsum(np.bincount(bwt[lf >= 0], minlength=256) > 0)
    preceding = symbol_codes.astype(np.min_scalar_type(symbol_codes[-1]))[bwt] * (
        lf >= 0
    )
    first_symbol = np.zeros_like(preceding)
    first_symbol[lf[lf >= 0]] = preceding[lf >= 0]
    interleave = np.argsort(first_symbol, kind="stable")
    is_block_start = is_run_start(first_symbol[interleave]) | (
        first_symbol[interleave] == 0
    )
    lcp = np.where(is_block_start, np.int32(0), np.int32(depth))

    # A block's id is its start position in the interleave.
    rows = interleave.copy()
    blocks = np.maximum.accumulate(np.arange(len(bwt), dtype=np.int32) * is_block_start)
    block_by_row = np.empty_like(blocks)
    block_by_row[rows] = blocks
    for prefix_length in range(1, depth):
        symbols = preceding.take(rows)
        order = symbols.argsort(kind="stable")[len(rows) - np.count_nonzero(symbols) :]
        rows = lf.take(rows).take(order)
        source_blocks = blocks.take(order)
        blocks = block_by_row.take(rows)
        is_block_start = is_run_start(blocks)
        (split_points,) = (is_run_start(source_blocks) & ~is_block_start).nonzero()
        if not len(split_points):
            break
        indices = np.arange(len(rows), dtype=np.int32)
        starts = np.maximum.accumulate(indices * is_block_start)
        positions = blocks + indices - starts
        has_split = np.zeros(len(rows), bool)
        has_split[starts.take(split_points)] = is_block_start[split_points] = True
        lcp[positions.take(split_points)] = prefix_length
        (active,) = has_split.take(starts).nonzero()
        rows = rows.take(active)
        blocks = np.maximum.accumulate((positions * is_block_start).take(active))
        interleave[positions.take(active)], block_by_row[rows] = rows, blocks
    return interleave, lcp
