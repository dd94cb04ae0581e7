"""Build a profile for each author name from all three tables, across all loads.

Co-authors and keywords are both treated as items on an author's articles. Joining authors to items is quadratic on a
*large* article, one with many of both. However, authors with the same set of large articles, such as consortium
members, co-occur with the same items there. Authors and items are therefore each grouped by that set (the ``circle``
column is the group id), and only the groups are joined.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.operators.cooccurrence import memberships
from litscope.scale.joins import salted_group_join, lookup_join, with_group_size
from litscope.scale.scratch import materialize
from litscope.schemas import Tables

# An article is large if both its author count and its item count exceed this threshold.
SHORT_LIST = 32


class _ItemGroups(NamedTuple):
    members: DataFrame
    """One row per ``item``, with its group id (``circle``)."""
    seats: DataFrame
    """One row per group and article, with the group's size (``n_members``) and smallest member (``first``)."""


def _collect_article_items(df: DataFrame, item: str) -> DataFrame:
    """Return each article's distinct values as ``item``, with their count as ``size``."""
    return materialize(
        with_group_size(memberships(df, item), "article_id", "size").withColumnRenamed(
            item, "item"
        )
    )


def _group_by_large_articles(items: DataFrame, large_ids: DataFrame) -> _ItemGroups:
    """Group items by their set of large articles, fingerprinted as a sum of 128-bit hashes."""
    matched = lookup_join(
        items.where(F.col("size") > SHORT_LIST).drop("size"),
        large_ids,
        ["article_id"],
        "semi",
    )
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "article_id").cast("decimal(20, 0)"))
        for seed in range(2)
    )
    members = materialize(
        matched.groupBy("item").agg(F.concat_ws(" ", *hash_sums).alias("circle"))
    )
    groups = materialize(
        members.groupBy("circle").agg(
            F.count("*").alias("n_members"), F.min("item").alias("item")
        )
    )
    return _ItemGroups(
        members,
        materialize(
            lookup_join(matched, groups, ["item"]).withColumnRenamed("item", "first")
        ),
    )


def _author_item_counts(
    authorships: DataFrame, authors: DataFrame, items: DataFrame, size: str
) -> DataFrame:
    """Return ``author`` and ``item`` pairs with their shared article count ``n`` and a partial count ``n_new``.

    Not every pair is returned, but each author's most frequent item is included, and ``n_new`` sums to the
    author's number of distinct items.
    """
    is_large = F.least("n_names", size) > SHORT_LIST
    small_article_counts = (
        salted_group_join(
            authorships.where(~is_large).select(
                "author", "article_id", F.col(size).alias("size")
            ),
            items,
            "article_id",
            "size",
        )
        .groupBy("author", "item")
        .agg(F.count("*").alias("n"))
    )
    large_ids = materialize(authorships.where(is_large).select("article_id").distinct())
    if large_ids.isEmpty():
        return small_article_counts.withColumn("n_new", F.lit(1))

    author_groups = _group_by_large_articles(authors, large_ids)
    item_groups = (
        author_groups
        if items is authors
        else _group_by_large_articles(items, large_ids)
    )
    item_side = materialize(
        with_group_size(item_groups.seats, "article_id", "size").withColumnRenamed(
            "circle", "met"
        )
    )
    sizes = materialize(item_side.select("article_id", "size").distinct())
    author_side = lookup_join(
        author_groups.seats.select("article_id", "circle"), sizes, ["article_id"]
    )
    group_pairs = materialize(
        salted_group_join(author_side, item_side, "article_id", "size")
        .groupBy("circle", "met", "n_members", "first")
        .agg(F.count("*").alias("n_large"))
    )
    top_item = F.min(F.struct(-F.col("n_large"), "first"))["first"]
    group_stats = group_pairs.groupBy("circle").agg(
        top_item.alias("item"),
        F.max("n_large").alias("n"),
        F.sum("n_members").alias("n_new"),
    )
    author_to_group = author_groups.members.toDF("author", "circle")
    large_article_counts = lookup_join(
        author_to_group, materialize(group_stats), ["circle"]
    ).drop("circle")

    joined = lookup_join(small_article_counts, author_to_group, ["author"], "left")
    joined = lookup_join(
        joined, item_groups.members.toDF("item", "met"), ["item"], "left"
    )
    joined = lookup_join(
        joined,
        group_pairs.select("circle", "met", "n_large"),
        ["circle", "met"],
        "left",
    )
    n_large = F.coalesce("n_large", F.lit(0))
    return large_article_counts.union(
        joined.select(
            "author", "item", F.col("n") + n_large, (n_large == 0).cast("long")
        )
    )


def _summarize_articles(pub_info: DataFrame, keywords: DataFrame) -> DataFrame:
    return (
        pub_info.select("article_id", "pub_month")
        .unionByName(keywords, allowMissingColumns=True)
        .groupBy("article_id")
        .agg(
            F.min("pub_month").alias("first_month"),
            F.max("pub_month").alias("last_month"),
            F.count("item").alias("n_keywords"),
        )
    )


def author_profiles(history: Tables) -> DataFrame:
    """Return each author's article and co-author counts, fractional credit, first and last month, and top keyword."""
    authors = _collect_article_items(history.pub_authors, "author")
    keywords = _collect_article_items(history.pub_keywords, "keyword")
    renamed = authors.withColumnsRenamed({"item": "author", "size": "n_names"})
    article_stats = _summarize_articles(history.pub_info, keywords)
    authorships = materialize(
        lookup_join(renamed, article_stats, ["article_id"], "left").fillna(
            0, ["n_keywords"]
        )
    )
    coauthor_counts = _author_item_counts(
        authorships, authors, authors, "n_names"
    ).groupBy("author")
    keyword_counts = _author_item_counts(
        authorships, authors, keywords, "n_keywords"
    ).groupBy("author")
    return (
        authorships.groupBy("author")
        .agg(
            F.count("*").alias("n_articles"),
            F.sum(1 / F.col("n_names")).alias("credit"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
        .join(coauthor_counts.agg((F.sum("n_new") - 1).alias("n_coauthors")), "author")
        .join(
            keyword_counts.agg(
                F.min(F.struct(-F.col("n"), "item"))["item"].alias("top_keyword")
            ),
            "author",
            "left",
        )
        .select(
            "author",
            "n_articles",
            "credit",
            "n_coauthors",
            "first_month",
            "last_month",
            "top_keyword",
        )
    )
