"""Parsing, validation and reconciliation of raw XML responses from the literature API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators import responses
from litscope.plans import intake
from litscope.queries.workspace import create_landing_folder
from litscope.scale.scratch import new_scratch_path
from litscope.sources.fetch_xml import (
    good_records,
    parse_ids,
    parse_records,
    split_responses,
)
from litscope.sources.landing import read_landing
from litscope.sources.search_xml import listings, parse_pages
from litscope.sources.tables import read_table


def scan_articles_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in an XML landing folder, with their run date and all catalogue fields."""
    return good_records(
        parse_records(read_landing(spark, create_landing_folder(spark, data_dir)))
    ).drop("source")


def xml_to_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid records from all fetch responses to a nested table, and read back their main fields."""
    articles = intake.xml_to_articles(
        read_table(spark, data_dir, "fetch_responses"),
        new_scratch_path(spark, "catalogue"),
    )
    return articles.select(
        "response_id",
        "article_id",
        "title",
        "abstract_sections",
        "country",
        F.col("issue_date.year").alias("issue_year"),
        F.col("issue_date.month").alias("issue_month"),
        "search_date",
        F.transform(
            "authors", lambda author: author.dropFields("collective_name", "identifier")
        ).alias("authors"),
        "keyword_lists",
    )


def validate_fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each fetch response, to identify those that need refetching."""
    fetch_df = read_table(spark, data_dir, "fetch_responses")
    return intake.validate_fetch_responses(
        fetch_df, new_scratch_path(spark, "validation")
    )


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article IDs from each run's search result pages."""
    search_df = read_table(spark, data_dir, "search_responses")
    return intake.parse_search_responses(
        search_df, new_scratch_path(spark, "validation")
    )


def fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the IDs returned by each run's search against the records it fetched."""
    search_df, fetch_df = (
        read_table(spark, data_dir, name)
        for name in ("search_responses", "fetch_responses")
    )
    records = good_records(parse_ids(split_responses(fetch_df)))
    return responses.reconcile_fetch_counts(
        listings(parse_pages(search_df)), records, search_df.unionByName(fetch_df)
    )


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build refetch requests for the IDs that no run fetched successfully."""
    search_results = listings(
        parse_pages(read_table(spark, data_dir, "search_responses"))
    )
    records = good_records(
        parse_ids(split_responses(read_table(spark, data_dir, "fetch_responses")))
    )
    return responses.build_refetch_requests(search_results, records)
