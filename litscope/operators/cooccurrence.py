"""Author and keyword co-occurrence within articles, across all loads.

These operators output pairs, so an article with k members yields k(k-1)/2 of them; salting spreads large
groups across tasks. The metrics in ``network`` avoid generating pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.scale.joins import salted_group_join, with_group_size
from litscope.scale.scratch import materialize


def memberships(df: DataFrame, member_col: str) -> DataFrame:
    """Materialise the distinct pairs of ``article_id`` and non-null ``member_col``."""
    return materialize(
        df.select("article_id", member_col)
        .where(F.col(member_col).isNotNull())
        .distinct()
    )


def _pairs(members: DataFrame, member_col: str, *attribute_cols: str) -> DataFrame:
    """Self-join each article's members into pairs with a < b, suffixing their columns with ``_a`` and ``_b``."""

    def with_suffix(suffix: str) -> DataFrame:
        return members.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in (member_col, *attribute_cols)}
        )

    joined = salted_group_join(with_suffix("a"), with_suffix("b"), "article_id", "size")
    return joined.where(F.col(f"{member_col}_a") < F.col(f"{member_col}_b"))


def coauthor_pairs(pub_authors: DataFrame) -> DataFrame:
    """Count shared articles per co-author pair. ``strength`` weights each article with k authors by 1/(k-1)."""
    bylines = with_group_size(memberships(pub_authors, "author"), "article_id", "size")
    return (
        _pairs(materialize(bylines.where(F.col("size") > 1)), "author")
        .groupBy("author_a", "author_b")
        .agg(
            F.count("*").alias("n_articles"),
            F.sum(1 / (F.col("size") - 1)).alias("strength"),
        )
    )


def keyword_cooccurrence(pub_keywords: DataFrame) -> DataFrame:
    """Count shared articles per keyword pair. ``lift`` is the ratio of that count to the count expected by chance."""
    article_keywords = memberships(pub_keywords, "keyword")
    n_tagged_articles = article_keywords.agg(
        F.count_distinct("article_id").cast("double")
    ).scalar()
    keywords_with_counts = materialize(
        with_group_size(article_keywords, "keyword", "n")
    )
    pair_candidates = materialize(
        with_group_size(keywords_with_counts, "article_id", "size").where(
            F.col("size") > 1
        )
    )
    lift = (
        F.col("n_articles")
        * n_tagged_articles
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return (
        _pairs(pair_candidates, "keyword", "n")
        .groupBy("keyword_a", "keyword_b", "n_a", "n_b")
        .agg(F.count("*").alias("n_articles"))
        .select("keyword_a", "keyword_b", "n_articles", lift.alias("lift"))
    )
