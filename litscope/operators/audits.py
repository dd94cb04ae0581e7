"""Consistency checks across the three tables.

Tables are compared with a union and a group-by. This needs one shuffle, and partial aggregation
reduces a skewed key to one row per task beforehand.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.text import digest
from litscope.operators.reports import unpivot_labels
from litscope.schemas import Tables

ROW_COUNTS = ["info_rows", "author_rows", "keyword_rows"]


def count_rows_per_key(
    tables: Tables, keys: Sequence[str] = ("run_date", "article_id")
) -> DataFrame:
    """Count rows per key in each of the three tables, with 0 where the key is absent."""
    tagged_dfs = (
        df.select(*keys, F.lit(i).alias("table_no")) for i, df in enumerate(tables)
    )
    counts = (
        F.count_if(F.col("table_no") == i).alias(name)
        for i, name in enumerate(ROW_COUNTS)
    )
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*counts)


def in_all_tables() -> Column:
    """Check whether a key from :func:`count_rows_per_key` has rows in all three tables."""
    return F.least(*ROW_COUNTS) > 0


def publications_with_counts(tables: Tables, *columns: str) -> DataFrame:
    """Return the given article columns with author and keyword row counts. Assumes each article is loaded once."""
    counts = count_rows_per_key(tables, ["article_id"]).drop("info_rows")
    return tables.pub_info.select("article_id", *columns).join(counts, "article_id")


def load_sizes(tables: Tables) -> DataFrame:
    """Count rows and distinct articles per table and load."""
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "run_date", "article_id")
        for name, df in tables._asdict().items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "run_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("article_id").alias("n_articles"),
        )
    )


def find_partially_loaded_articles(tables: Tables) -> DataFrame:
    """Return articles that a load wrote to some but not all of the three tables."""
    return count_rows_per_key(tables).where(~in_all_tables())


def audit_double_counting(tables: Tables) -> DataFrame:
    """Return the row count, distinct article count and their ratio for each label in the four reports."""
    label_dfs = [
        unpivot_labels(
            tables.pub_info,
            "report",
            {"country": "country", "month": "pub_period"},
            "article_id",
        ),
        unpivot_labels(
            tables.pub_authors, "report", {"author": "author"}, "article_id"
        ),
        unpivot_labels(
            tables.pub_keywords, "report", {"keyword": "keyword"}, "article_id"
        ),
    ]
    return (
        reduce(DataFrame.unionByName, label_dfs)
        .groupBy("report", "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("article_id").alias("n_articles"),
        )
        .withColumn("inflation", F.col("n_rows") / F.col("n_articles"))
    )


def classify_title_matches(old: Tables) -> DataFrame:
    """Classify each title in the legacy database as orphan, ambiguous, partial or ok."""
    versions = old.pub_info.groupBy("title").agg(
        F.count_distinct(digest("abstract", "country")).alias("versions")
    )
    status = (
        F.when(F.col("info_rows") == 0, "orphan")
        .when(F.col("versions") > 1, "ambiguous")
        .when(~in_all_tables(), "partial")
        .otherwise("ok")
    )
    return (
        count_rows_per_key(old, ["title"])
        .join(versions, "title", "left")
        .fillna(0, ["versions"])
        .select("title", status.alias("status"), "versions", *ROW_COUNTS)
    )
