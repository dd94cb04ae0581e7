"""Explicit schemas. Schema inference would cost an extra scan and read month ``03`` as a number."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARTICLE_FIELDS = """
    search_date date, title string, abstract_sections array<string>, journal string, country string,
    issue_date struct<year: string, month: string, day: string, free_text: string>,
    authors array<struct<last_name: string, fore_name: string, collective_name: string,
                         identifier: string, affiliations: array<string>>>,
    keyword_lists array<array<string>>
"""

SCHEMAS = {
    # The catalogue: one row per delivery of an article. Rows with the same ID and arrival time are exact duplicates.
    "articles": f"article_id string, received_at timestamp, {ARTICLE_FIELDS}",
    # Raw XML responses from the literature service.
    "search_responses": "response_id bigint, run_date date, received_at timestamp, body string",
    "fetch_responses": "response_id bigint, run_date date, received_at timestamp, body string",
    # User requests.
    "id_requests": "request_id bigint, article_id string",
    "saved_searches": "search_id bigint, term string, min_date date, max_date date",
    # History tables. A load consists of all rows with the same run_date.
    "pub_info": (
        "article_id string, title string, abstract string, country string, "
        "pub_period string, pub_month date, run_date date"
    ),
    "pub_authors": "article_id string, title string, author string, affiliation string, run_date date",
    "pub_keywords": "article_id string, title string, keyword string, run_date date",
    # Exports from a legacy database that uses title as its join key.
    "old_pub_info": "title string, abstract string, country string, pub_date string",
    "old_authors": "title string, author string, affiliation_info string",
    "old_keywords": "title string, keyword string",
}


class Tables(NamedTuple):
    """The publication, author and keyword DataFrames for a batch or the full history."""

    pub_info: DataFrame
    pub_authors: DataFrame
    pub_keywords: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Tables":
        """Apply the same transformation to all three tables."""
        return Tables(*(transform(df) for df in self))

    def where(self, condition: Column) -> "Tables":
        """Filter all three tables by a condition on their shared columns."""
        return self.map(lambda df: df.where(condition))


TABLE_NAMES = Tables._fields

QUARANTINE_SCHEMA = "source string, problem string, text string, run_date date"

STORED_SCHEMAS = {
    **{name: SCHEMAS[name] for name in TABLE_NAMES},
    # Orphaned rows removed by compaction because their article was never written to all three tables.
    **{f"stray_{name}": SCHEMAS[name] for name in TABLE_NAMES},
    # Quarantined input that could not be parsed.
    "bad_records": QUARANTINE_SCHEMA,
    "bad_pages": QUARANTINE_SCHEMA,
    # Responses already loaded by batch jobs, and per-run counts of IDs found and records fetched.
    "loaded_responses": "source string, run_date date",
    "run_counts": "requested bigint, fetched bigint, run_date date",
}


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame without requiring a Python worker."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )
