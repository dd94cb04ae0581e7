"""Flatten nested records into publication, author and keyword rows.

Nothing here shuffles. Id and title are carried through the explode instead of being joined back, so rows are
never mixed between records with the same id or title. ``carry`` lists additional pass-through columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.functions.dates import publication_month, publication_period
from litscope.functions.records import (
    author_name,
    first_abstract,
    is_complete,
    last_affiliation,
    missing_fields,
)
from litscope.functions.text import lower_case
from litscope.schemas import Tables


def filter_complete_records(
    articles: DataFrame, require_keywords: bool = False
) -> DataFrame:
    """Return the records that have a title, issue date, author list, abstract and country."""
    return articles.where(is_complete(require_keywords))


def with_completeness(articles: DataFrame) -> DataFrame:
    """Add both completeness flags and the names of the missing fields."""
    return articles.withColumns(
        {
            "complete": is_complete(),
            "complete_with_keywords": is_complete(require_keywords=True),
            "missing": missing_fields(),
        }
    )


def pub_info_rows(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per record, with its first abstract section and publication period."""
    return records.select(
        "article_id",
        "title",
        first_abstract().alias("abstract"),
        "country",
        publication_period(F.col("issue_date")).alias("pub_period"),
        publication_month(F.col("issue_date")).alias("pub_month"),
        *carry,
    )


def author_entries(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode authors into one flat row per entry, numbered from 1. A null or empty list yields one null row."""
    entries = records.select(
        "article_id", *carry, F.posexplode_outer("authors").alias("place", "entry")
    )
    return entries.select(
        "article_id", (F.col("place") + 1).alias("author_no"), "entry.*", *carry
    )


def author_rows(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per authorship, with the full name and the last affiliation."""
    return author_entries(records, ["title", *carry]).select(
        "article_id",
        "title",
        author_name("fore_name", "last_name").alias("author"),
        last_affiliation("affiliations").alias("affiliation"),
        *carry,
    )


def keyword_rows(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per lowercased keyword. A null or empty list, outer or inner, yields one null row."""
    return (
        records.withColumn("keywords", F.explode_outer("keyword_lists"))
        .withColumn("keyword", F.explode_outer("keywords"))
        .select("article_id", "title", lower_case("keyword").alias("keyword"), *carry)
    )


def flatten(records: DataFrame, carry: Sequence[str] = ("run_date",)) -> Tables:
    """Flatten records into the three tables. Every record has at least one row in each."""
    return Tables(
        pub_info_rows(records, carry),
        author_rows(records, carry),
        keyword_rows(records, carry),
    )
