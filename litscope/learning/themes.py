"""Research themes: communities of keywords that co-occur in articles more often than expected by chance.

The objective is the bipartite modularity of the article-keyword graph (Barber, 2007). With the themes of one
side fixed, each node on the other side has an independent best theme, so all are updated in parallel. Between
updates, small themes are merged into larger ones. No step generates an article's keyword pairs.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.operators.cooccurrence import memberships
from litscope.operators.reports import count_by
from litscope.scale.joins import lookup_join, repeated_join, with_group_size
from litscope.scale.scratch import drop_materialized, materialize

log = logging.getLogger(__name__)

# A keyword on more than this fraction of all articles is too generic to seed a theme.
GENERIC_KEYWORD_SHARE = 0.05


def _with_volume(nodes: DataFrame, node_col: str) -> DataFrame:
    """Return each node's ``theme`` and that theme's ``volume``, its total degree on this side of the graph."""
    volumes = nodes.groupBy("theme").agg(F.sum("degree").alias("volume"))
    return lookup_join(nodes.select(node_col, "theme"), volumes, ["theme"])


def _assign_best_theme(candidates: DataFrame, node_col: str, n_edges: int) -> DataFrame:
    """Assign each node the theme for which its edge count ``n`` most exceeds the count expected by chance."""
    excess = F.col("n") - F.col("degree") * (F.col("volume") / n_edges)
    best = candidates.groupBy(node_col, "degree").agg(
        F.max(F.struct(excess.alias("excess"), "theme")).alias("best")
    )
    return best.select(node_col, "degree", "best.*")


def _build_theme_graph(candidates: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the edges between each ``theme`` and each ``other`` theme, including self-loops.

    ``out`` counts edges from the theme's articles to the other's keywords, and ``back`` the reverse.
    """
    article_themes = articles.select("article_id", F.col("theme").alias("home"))
    counts = (
        lookup_join(candidates, article_themes, ["article_id"])
        .groupBy("home", "theme")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts)
    outgoing = counts.select("home", "theme", "n", F.lit(0))
    incoming = counts.select("theme", "home", F.lit(0), "n")
    return outgoing.union(incoming).toDF("theme", "other", "out", "back")


def _find_theme_merges(graph: DataFrame, n_edges: int) -> DataFrame:
    """Map each theme to the larger ``other`` with the best modularity gain, unless that one has a merge target too."""
    sizes = graph.groupBy("theme").agg(
        F.sum("out").alias("out"), F.sum("back").alias("back")
    )
    pairs = graph.groupBy("theme", "other").agg(
        F.sum(F.col("out") + F.col("back")).alias("shared")
    )
    pairs = lookup_join(pairs, sizes, ["theme"])
    pairs = lookup_join(
        pairs, sizes.toDF("other", "other_out", "other_back"), ["other"]
    )

    expected = F.col("out") / n_edges * F.col("other_back") + F.col(
        "other_out"
    ) / n_edges * F.col("back")
    gain = F.col("shared") - expected
    theme_size = F.col("out") + F.col("back")
    other_size = F.col("other_out") + F.col("other_back")
    other_is_larger = (other_size > theme_size) | (
        (other_size == theme_size) & (F.col("other") > F.col("theme"))
    )
    best_target = F.max(F.struct(gain, "other"))["other"].alias("other")
    merges = materialize(
        pairs.where(other_is_larger & (gain > 0)).groupBy("theme").agg(best_target)
    )
    return lookup_join(
        merges, merges.select(F.col("theme").alias("other")), ["other"], "anti"
    )


def _assign_article_themes(candidates: DataFrame, n_edges: int) -> DataFrame:
    """Assign each article its best theme, then merge themes."""
    candidates = materialize(candidates)
    articles = materialize(_assign_best_theme(candidates, "article_id", n_edges))
    merged = lookup_join(
        articles,
        _find_theme_merges(_build_theme_graph(candidates, articles), n_edges),
        ["theme"],
        "left",
    )
    assignments = materialize(
        merged.select(
            "article_id", "degree", F.coalesce("other", "theme").alias("theme")
        )
    )
    drop_materialized(candidates, articles)
    return assignments


def _find_themes(edges: DataFrame, min_gain: float) -> DataFrame:
    """Assign a ``theme`` id to each ``keyword``. ``edges`` must include the degrees of both endpoints."""
    n_edges, n_tagged = edges.agg(F.count("*"), F.count_distinct("article_id")).first()
    is_specific = F.col("n_articles") <= max(2.0, GENERIC_KEYWORD_SHARE * n_tagged)
    seed_theme = F.max(
        F.struct(is_specific, "n_articles", F.xxhash64("keyword").alias("theme"))
    )["theme"]
    articles = materialize(
        edges.groupBy("article_id").agg(
            F.count("*").alias("degree"), seed_theme.alias("theme")
        )
    )
    best, best_modularity = None, float("-inf")
    with repeated_join(edges, ["article_id"]) as join_on_article, repeated_join(
        edges, ["keyword"]
    ) as join_on_keyword:
        while True:
            joined = join_on_article(_with_volume(articles, "article_id"))
            candidates = count_by(
                joined,
                "keyword",
                F.col("n_articles").alias("degree"),
                "theme",
                "volume",
            )
            keywords = materialize(_assign_best_theme(candidates, "keyword", n_edges))
            modularity = (
                keywords.agg(F.try_divide(F.sum("excess"), F.lit(n_edges))).first()[0]
                or 0.0
            )
            log.info("Keyword themes: modularity %.4f", modularity)
            if modularity < best_modularity + min_gain:
                return keywords if modularity > best_modularity else best
            drop_materialized(best, articles)
            best, best_modularity = keywords, modularity

            joined = join_on_keyword(_with_volume(keywords, "keyword"))
            candidates = count_by(
                joined,
                "article_id",
                F.col("n_keywords").alias("degree"),
                "theme",
                "volume",
            )
            articles = _assign_article_themes(candidates, n_edges)


def keyword_communities(pub_keywords: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return each keyword's community, named after its most frequent keyword, and the community's size.

    The search stops when an iteration improves the modularity, which is at most 1, by less than ``min_gain``. A
    keyword that never co-occurs with another forms a singleton community.
    """
    edges = memberships(pub_keywords, "keyword")
    keywords = materialize(
        edges.groupBy("keyword").agg(F.count("*").alias("n_articles"))
    )
    cooccurring = materialize(
        with_group_size(edges, "article_id", "n_keywords").where(
            F.col("n_keywords") > 1
        )
    )
    themes = _find_themes(
        materialize(with_group_size(cooccurring, "keyword", "n_articles")), min_gain
    )
    members = materialize(
        keywords.join(themes, "keyword", "left").select(
            "keyword",
            "n_articles",
            F.coalesce("theme", F.xxhash64("keyword")).alias("theme"),
        )
    )
    communities = members.groupBy("theme").agg(
        F.min(F.struct(-F.col("n_articles"), "keyword"))["keyword"].alias("community"),
        F.count("*").alias("community_size"),
    )
    return lookup_join(members, communities, ["theme"]).select(
        "keyword", "community", "community_size", "n_articles"
    )
