"""PageRank iterations on the author-article graph, with vertices hashed into blocks and indexed there by ``slot``.

A tile holds the edges between one author block and one article block. Both blocks store it, so an iteration only
shuffles messages of values in the tile's edge order: eight bytes per edge, with no per-edge keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.operators.cooccurrence import memberships
from litscope.operators.reports import count_by
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import drop_materialized, materialize
from litscope.scale.sizing import estimate_partitions

SEATS_PER_BLOCK = 200_000

_PARCELS = "block int, peer int, amounts array<double>"
_STATE = "block int, scores array<double>, stepped array<double>, move double"
# Sentinel peer ids for the messages that carry a block's own scores. They sort before all real peers.
_PREVIOUS, _CURRENT = -2, -1


def _assign_block_slots(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    slot = F.row_number().over(Window.partitionBy("block").orderBy(key)) - 1
    return materialize(
        df.withColumn("block", F.pmod(F.hash(key), n_blocks)).withColumn("slot", slot)
    )


def build_tiled_graph(
    pub_authors: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Return authors with a co-author, tiles by author block, tiles by article block, and the partition count."""
    authorships = memberships(pub_authors, "author")
    n_authorships = authorships.count()
    n_blocks = n_authorships // SEATS_PER_BLOCK + 1
    n_partitions = estimate_partitions(authorships, n_authorships)
    articles = _assign_block_slots(
        count_by(authorships, "article_id").where(F.col("n") > 1),
        "article_id",
        n_blocks,
    )
    articles = articles.withColumn("n", F.col("n").cast("int") - 1).toDF(
        "article_id", "others", "peer", "byline"
    )
    edges = materialize(
        lookup_join(
            authorships, articles, ["article_id"], n_partitions=n_partitions
        ).drop("article_id")
    )
    authors = _assign_block_slots(
        edges.groupBy("author").agg(F.count("*").alias("n_articles")),
        "author",
        n_blocks,
    )
    tiles = materialize(
        lookup_join(edges, authors, ["author"], n_partitions=n_partitions)
        .repartition(n_partitions, "block", "peer")
        .groupBy("block", "peer")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "byline", "others"))).alias(
                "seats"
            )
        )
    )
    drop_materialized(authorships, edges)
    author_tiles = tiles.select("block", "peer", "seats.slot", "seats.others").toDF(
        "block", "peer", "slots", "others"
    )
    article_tiles = tiles.select("peer", "block", "seats.byline").toDF(
        "block", "peer", "slots"
    )
    return authors, author_tiles, article_tiles, n_partitions


def _flatten_by_peer(table: pa.Table, column: str) -> np.ndarray:
    """Concatenate the column's lists into one array, ordered by peer."""
    return (
        table.select(["peer", column])
        .sort_by("peer")[column]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )


def _build_messages(tiles: pa.Table, amounts: np.ndarray) -> pa.Table:
    """Build one message per peer block, with a value for each edge in the shared tile."""
    tiles = tiles.sort_by("peer")
    offsets = np.append(
        0, tiles["slots"].combine_chunks().value_lengths().to_numpy().cumsum()
    )
    payloads = pa.ListArray.from_arrays(
        offsets.astype(np.int32), amounts[_flatten_by_peer(tiles, "slots")]
    )
    return pa.table(
        {"block": tiles["peer"], "peer": tiles["block"], "amounts": payloads}
    )


def _scatter_scores(tiles: pa.Table, scores: pa.Table) -> pa.Table:
    return _build_messages(
        tiles,
        _flatten_by_peer(scores, "amounts")
        / np.bincount(
            _flatten_by_peer(tiles, "slots"), _flatten_by_peer(tiles, "others")
        ),
    )


def _aggregate_contributions(tiles: pa.Table, paid: pa.Table) -> pa.Table:
    return _build_messages(
        tiles,
        np.bincount(
            _flatten_by_peer(tiles, "slots"), _flatten_by_peer(paid, "amounts")
        ),
    )


def _update_scores(
    tiles: pa.Table, messages: pa.Table, damping: float, weight: float
) -> pa.Table:
    slots = _flatten_by_peer(tiles, "slots")
    n_articles = np.bincount(slots)
    degrees = np.bincount(slots, _flatten_by_peer(tiles, "others"))
    previous, scores, article_sums = np.split(
        _flatten_by_peer(messages, "amounts"), [len(degrees), 2 * len(degrees)]
    )
    updated = (
        1
        - damping
        + damping * (np.bincount(slots, article_sums) - n_articles * (scores / degrees))
    )
    # Discount floating-point error, which on a very large score could exceed the tolerance and prevent convergence.
    max_delta = np.max(np.abs(updated - scores) - 1e-10 * updated)
    accelerated = weight * updated + (1 - weight) * previous
    return pa.table(
        {
            "block": tiles["block"][:1],
            "scores": [accelerated],
            "stepped": [updated],
            "move": [max_delta],
        }
    )


def pagerank_step(
    author_tiles: DataFrame,
    article_tiles: DataFrame,
    previous: DataFrame,
    current: DataFrame,
    damping: float,
    weight: float,
) -> DataFrame:
    """Run one PageRank iteration.

    Return each block's unaccelerated scores (``stepped``), their largest change (``move``) and the
    Chebyshev-accelerated ``scores``.
    """

    def to_messages(state: DataFrame, peer: int) -> DataFrame:
        return state.select("block", F.lit(peer), "scores").toDF(
            "block", "peer", "amounts"
        )

    authors = author_tiles.groupBy("block")
    articles = article_tiles.groupBy("block")
    contribs = authors.cogroup(
        to_messages(current, _CURRENT).groupBy("block")
    ).applyInArrow(_scatter_scores, _PARCELS)
    totals = articles.cogroup(contribs.groupBy("block")).applyInArrow(
        _aggregate_contributions, _PARCELS
    )
    incoming = (
        totals.union(to_messages(previous, _PREVIOUS))
        .union(to_messages(current, _CURRENT))
        .groupBy("block")
    )
    return authors.cogroup(incoming).applyInArrow(
        lambda tiles, msgs: _update_scores(tiles, msgs, damping, weight), _STATE
    )
