"""Metrics on the co-author graph, in which two authors share an edge if they share an article in any load.

All metrics traverse the bipartite author-article graph, so an article with k authors costs k rows, not k^2 edges.
"""

import logging
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.operators import pagerank
from litscope.operators.cooccurrence import memberships
from litscope.operators.reports import count_by, named_authors
from litscope.scale.components import connected_components, with_component
from litscope.scale.joins import laid_out, lookup_join, repeated_join
from litscope.scale.ranking import order_by_count, top_k
from litscope.scale.scratch import drop_materialized, materialize, new_scratch_path
from litscope.scale.shipping import distribute_library

log = logging.getLogger(__name__)


def coauthor_components(pub_authors: DataFrame) -> DataFrame:
    """Return each author's connected component, labeled by its first name in code point order, and its size."""
    authorships = memberships(pub_authors, "author")
    hubs = authorships.groupBy("article_id").agg(F.min("author").alias("hub"))
    labels = connected_components(
        lookup_join(authorships, hubs, ["article_id"]).select("author", "hub")
    )
    authors = materialize(
        with_component(authorships.select("author").distinct(), "author", labels)
    )
    components = materialize(
        authors.groupBy("component").agg(
            F.min("author").alias("first_name"), F.count("*").alias("component_size")
        )
    )
    return lookup_join(authors, components, ["component"]).select(
        "author", F.col("first_name").alias("component"), "component_size"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights (Golub and Varga, 1961). Requires an undirected graph."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def author_pagerank(
    pub_authors: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank for authors with a co-author, weighting edges by the number of shared articles.

    In each iteration, an author sends their score divided by their weighted degree to each of their articles
    and receives the other authors' contributions. Chebyshev acceleration halves the number of iterations.

    Iteration stops when no score would change by more than ``tolerance`` times the teleport term, which
    guarantees that no score's relative error exceeds ``tolerance``.
    """
    distribute_library(pub_authors.sparkSession)
    authors, author_tiles, article_tiles, n_partitions = pagerank.build_tiled_graph(
        pub_authors
    )
    n_authors, mean_articles = (
        F.lit(value) for value in authors.agg(F.count("*"), F.avg("n_articles")).first()
    )
    # Scores are normalized to a mean of 1. Initializing them from article counts starts close to the solution.
    initial_score = (1 - damping + damping * F.col("n_articles") / mean_articles).alias(
        "score"
    )
    scores = F.sort_array(F.collect_list(F.struct("slot", initial_score)))["score"]
    previous = state = materialize(authors.groupBy("block").agg(scores.alias("scores")))
    with (
        laid_out(author_tiles, "block", n_partitions) as by_author,
        laid_out(article_tiles, "block", n_partitions) as by_article,
    ):
        for weight in _chebyshev_weights(damping):
            next_state = materialize(
                pagerank.pagerank_step(
                    by_author, by_article, previous, state, damping, weight
                )
            )
            if previous is not state:
                drop_materialized(previous)
            previous, state = state, next_state
            max_delta = state.agg(F.max("move")).first()[0] or 0.0
            log.info("PageRank: largest move %.2g", max_delta)
            if max_delta <= tolerance * (1 - damping):
                break
    final = state.select("block", F.posexplode("stepped").alias("slot", "stepped"))
    return authors.join(final, ["block", "slot"]).select(
        "author", F.try_divide("stepped", n_authors).alias("score")
    )


def collaboration_distance(
    pub_authors: DataFrame, origin: str | None = None
) -> DataFrame:
    """Return each author's shortest-path distance to ``origin``, or null if unreachable.

    ``origin`` defaults to the author with the most rows. Uses breadth-first search. The graph is undirected,
    so the check for visited authors only needs the last two levels.
    """
    spark = pub_authors.sparkSession
    authorships = memberships(pub_authors, "author")
    authors = materialize(count_by(named_authors(pub_authors), "author"))
    start = (
        top_k(authors, order_by_count("author"), 1)
        if origin is None
        else authors.where(F.col("author") == origin)
    )
    levels_path = new_scratch_path(spark, "levels")

    def save_level(hops: int, level: DataFrame) -> DataFrame:
        level.select("author").write.parquet(f"{levels_path}/hops={hops}")
        return spark.read.schema("author string").parquet(f"{levels_path}/hops={hops}")

    previous_frontier = frontier = save_level(0, start)
    with (
        repeated_join(authorships, ["author"]) as get_articles,
        repeated_join(authorships, ["article_id"]) as get_authors,
    ):
        for hops in count(1):
            if frontier.isEmpty():
                break
            coauthors = get_authors(
                get_articles(frontier).select("article_id").distinct()
            ).select("author")
            # One groupBy deduplicates and excludes visited authors; partial aggregation handles hot keys.
            flagged = coauthors.withColumn("new", F.lit(True)).unionByName(
                frontier.unionByName(previous_frontier).withColumn("new", F.lit(False))
            )
            unvisited = (
                flagged.groupBy("author")
                .agg(F.bool_and("new").alias("new"))
                .where("new")
            )
            previous_frontier, frontier = frontier, save_level(hops, unvisited)
    distances = spark.read.schema("author string, hops int").parquet(levels_path)
    return authors.join(distances, "author", "left").select("author", "hops")
