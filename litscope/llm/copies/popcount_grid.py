"""Matching 64-bit fingerprints within a small Hamming distance, using a grid range join on their popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit moves the
point one step along one axis, so the Manhattan distance between two points is a lower bound on the Hamming distance.

Probing all neighbouring cells is infeasible with this many axes. Instead, the axes are split into groups, with one
grid of unit cells for each way of excluding d groups. Points within distance d differ along at most d axes, so they
share a cell in at least one grid. Larger inputs use more groups, which makes the grids finer.

Near-duplicates of one text concentrate in a few cells, however fine the grids. Each dense cell gets d + 1 subgrids
with one-bit segments and disjoint axes. Together they distinguish all its n points, so each typically splits them into
at least n^(1/(d+1)) cells. This recurses until no cell is dense, which avoids all-pairs comparison of dense cells.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.llm.support.staging import stage
from litscope.llm.support.workers import map_batches
from litscope.scale.joins import lookup_join
from litscope.scale.sizing import get_shuffle_partitions

# 2-bit popcounts distinguish 2^45 random fingerprints. 4-bit ones distinguish only 2^30, too few for a large corpus.
SEGMENT_BITS = 2
# Maximum expected number of unrelated points per cell.
CELL_POINTS = 512
# A cell is split into a few strips of this size, and each pair of strips forms a tile that is searched independently.
STRIP_POINTS = 2048

_N_AXES = 64 // SEGMENT_BITS
_SEGMENT = 2**SEGMENT_BITS - 1


def choose_grid_axes(n_points: int, max_distance: int) -> list[list[int]]:
    """Return the axes of each grid, using the fewest axis groups that keep cells sparse."""
    if not 0 <= max_distance < _N_AXES:
        raise ValueError(f"The distance must be from 0 to {_N_AXES - 1}.")
    collision_prob = comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
    n_groups = max_distance + 1
    while (
        n_groups < _N_AXES
        and n_points * collision_prob ** (_N_AXES * (1 - max_distance / n_groups))
        > CELL_POINTS
    ):
        n_groups += 1
    return [
        [axis for axis in range(_N_AXES) if axis % n_groups not in excluded_groups]
        for excluded_groups in combinations(range(n_groups), max_distance)
    ]


def _coordinate(axis: int) -> Column:
    return F.bit_count(
        F.shiftrightunsigned("fingerprint", axis * SEGMENT_BITS).bitwiseAND(_SEGMENT)
    )


def _assign_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``fingerprint`` to one ``cell`` per grid."""
    point = [_coordinate(axis) for axis in range(_N_AXES)]
    cell_ids = [
        F.xxhash64(F.lit(grid), *(point[axis] for axis in axes))
        for grid, axes in enumerate(
            choose_grid_axes(fingerprints.count(), max_distance)
        )
    ]
    return stage(
        fingerprints.select("fingerprint", F.explode(F.array(*cell_ids)).alias("cell"))
    )


def _split_dense_cells(
    cells: DataFrame, dense_cells: DataFrame, n_grids: int
) -> DataFrame:
    """Reassign each dense cell's points to subgrids, distributing its bits round-robin, most balanced first."""
    bit_stats = (
        F.struct(
            F.abs(
                2 * F.sum(F.getbit("fingerprint", F.lit(position))) - F.count("*")
            ).alias("lead"),
            F.shiftleft(F.lit(1).cast("long"), position).alias("bit"),
        )
        for position in range(64)
    )
    ranked_bits = (
        lookup_join(cells, dense_cells, ["cell"], "semi")
        .groupBy("cell")
        .agg(F.sort_array(F.array(*bit_stats))["bit"].alias("bits"))
    )
    masks = (
        reduce(
            lambda mask, rank: mask.bitwiseOR(F.col("bits")[rank]),
            range(grid, 64, n_grids),
            F.lit(0).cast("long"),
        )
        for grid in range(n_grids)
    )
    subgrids = stage(
        ranked_bits.select("cell", F.explode(F.array(*masks)).alias("mask"))
    )
    subcell_id = F.xxhash64(
        "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return stage(
        lookup_join(cells, subgrids, ["cell"]).select(
            "fingerprint", subcell_id.alias("cell")
        )
    )


def _assign_tiles(cells: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``fingerprint`` to bounded-size tiles. Any two in a cell within ``max_distance`` share a ``tile``."""
    n_grids = max_distance + 1
    cell_size = F.coalesce("count", F.lit(1))
    # Up to this size, subgrids would replicate a point more than strips do, or by more than they shrink the cell.
    is_dense = cell_size > float(max(n_grids * STRIP_POINTS, n_grids**n_grids))
    large_cells = stage(cells.groupBy("cell").count().where(cell_size > STRIP_POINTS))
    n_strips = F.ceil(cell_size / STRIP_POINTS)
    strip = F.pmod(F.xxhash64("fingerprint"), n_strips)
    tiles = (
        lookup_join(cells, large_cells, ["cell"], "left")
        .where(~is_dense)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_strips - 1)))
        .where((n_strips == 1) | (F.col("other") != strip))
        .select(
            F.xxhash64(
                "cell", F.least(strip, "other"), F.greatest(strip, "other")
            ).alias("tile"),
            "fingerprint",
        )
    )
    dense_cells = large_cells.where(is_dense).select("cell")
    return (
        tiles
        if dense_cells.isEmpty()
        else tiles.union(
            _assign_tiles(_split_dense_cells(cells, dense_cells, n_grids), max_distance)
        )
    )


def _unary_encode(fingerprints: np.ndarray) -> np.ndarray:
    """Encode each segment's popcount in unary, so Manhattan distance is the popcount of an XOR."""
    shifts = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
    counts = np.bitwise_count(fingerprints[:, None] >> shifts & np.uint64(_SEGMENT))
    return np.bitwise_or.reduce(
        (np.uint64(1) << counts) - np.uint64(1) << shifts, axis=1
    )


def _spanning_edges(points: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Scan each tile in popcount order, keeping only the edges that merge two connected components."""
    tiles = points["tile"].to_numpy()
    signed = points["fingerprint"].to_numpy()
    fingerprints = signed.view(np.uint64)
    unary = _unary_encode(fingerprints)
    popcounts = np.bitwise_count(fingerprints)
    components = np.arange(len(tiles))
    rows = np.arange(len(tiles))
    edges = []
    for step in range(1, len(tiles)):
        rows = rows[rows + step < len(tiles)]
        rows = rows[
            (tiles[rows + step] == tiles[rows])
            & (popcounts[rows + step] <= popcounts[rows] + max_distance)
        ]
        if not len(rows):
            break
        candidates = rows[
            np.bitwise_count(unary[rows] ^ unary[rows + step]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + step])
            <= max_distance
        ]
        for row in matches[components[matches] != components[matches + step]]:
            if components[row] != components[row + step]:
                components[components == components[row + step]] = components[row]
                edges.append((row, row + step))
    endpoints = signed[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})


def _find_tile_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find edges in sorted batches, buffering each batch's last tile because it may continue in the next batch."""
    buffer = []
    for batch in batches:
        points = pa.concat_batches([*buffer, batch])
        tiles = points["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _spanning_edges(points.slice(0, last_tile_start), max_distance)
        buffer = [points.slice(last_tile_start)]
    yield from (_spanning_edges(points, max_distance) for points in buffer)


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values differing in at most ``max_distance`` bits.

    The edges give the same connected components as all such pairs, but each tile emits fewer edges than it has points.
    """
    sorted_points = (
        _assign_tiles(_assign_cells(fingerprints, max_distance), max_distance)
        .repartition(get_shuffle_partitions(fingerprints), "tile")
        .sortWithinPartitions("tile", F.bit_count("fingerprint"), "fingerprint")
    )
    return map_batches(
        sorted_points, partial(_find_tile_edges, max_distance), "a long, b long"
    )
