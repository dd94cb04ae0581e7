"""Jobs that parse, validate and fetch records, quarantining invalid input."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.operators.copies import fetch_by_ids
from litscope.operators.normalize import with_completeness
from litscope.operators.responses import listed_ids, response_status
from litscope.operators.saved_searches import blank_terms
from litscope.scale.scratch import materialize
from litscope.schemas import SCHEMAS
from litscope.sources.fetch_xml import (
    BOOK_TAG,
    RECORD_TAG,
    bad_records,
    good_records,
    parse_ids,
    parse_records,
    split_responses,
    with_source,
)
from litscope.sources.publish import write_table
from litscope.sources.run_tables import RunTable, quarantine_table
from litscope.sources.search_xml import listings, parse_pages
from litscope.sources.store import collect_run_dates

log = logging.getLogger(__name__)

_CATALOGUE_SCHEMA = f"response_id bigint, {SCHEMAS['articles']}, run_date date"


def xml_to_articles(
    responses: DataFrame, output: str, record_tag: str = RECORD_TAG
) -> DataFrame:
    """Parse fetch responses into the catalogue at ``<output>/articles.parquet`` and return it.

    Only the run dates present in ``responses`` are overwritten in the catalogue and its quarantine table.
    """
    spark = responses.sparkSession
    run_dates = collect_run_dates(responses)
    parsed = materialize(parse_records(split_responses(responses, record_tag)))
    quarantine_table(spark, output, "records").replace_runs(
        bad_records(parsed), run_dates
    )
    catalogue = RunTable(spark, f"{output}/articles.parquet", _CATALOGUE_SCHEMA)
    catalogue.replace_runs(good_records(parsed), run_dates)
    return catalogue.read()


def validate_fetch_responses(
    responses: DataFrame,
    output: str,
    record_tag: str = RECORD_TAG,
    book_tag: str = BOOK_TAG,
) -> DataFrame:
    """Return each response's status, and write bad records to ``<output>/quarantine/records``."""
    parsed = materialize(parse_ids(split_responses(responses, record_tag)))
    quarantine = quarantine_table(responses.sparkSession, output, "records")
    quarantine.replace_runs(bad_records(parsed), collect_run_dates(responses))
    return response_status(responses, parsed, record_tag, book_tag)


def parse_search_responses(responses: DataFrame, output: str) -> DataFrame:
    """Return each run's search result ids, and write unparseable pages to ``<output>/quarantine/pages``."""
    pages = materialize(parse_pages(with_source(responses)))
    quarantine = quarantine_table(responses.sparkSession, output, "pages")
    quarantine.replace_runs(bad_records(pages), collect_run_dates(responses))
    return listed_ids(listings(pages))


def validate_articles(articles: DataFrame, output: str) -> DataFrame:
    """Sort whole records into ``<output>/checked/status=complete`` and ``status=rejected`` in one pass.

    Each record keeps the names of its missing fields. Both halves are returned as read back.
    """
    status = F.when(F.col("complete"), "complete").otherwise("rejected")
    validated = with_completeness(articles).withColumn("status", status)
    return write_table(validated, output, "checked", partition_by=["status"])


def validate_searches(searches: DataFrame, output: str) -> DataFrame:
    """Return the saved searches, having listed all that can't match anything in ``<output>/blank_terms``."""
    write_table(blank_terms(searches), output, "blank_terms")
    return searches


def fetch_requested_articles(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the records for the requested ids, and log how many were found."""
    found = materialize(fetch_by_ids(articles, requests))
    log.info("%d ids requested, %d records found", requests.count(), found.count())
    return found
