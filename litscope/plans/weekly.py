"""The weekly Sunday refresh, the initial backfill, and catch-up for missed runs."""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.functions.dates import LOOKBACK_DAYS, lookback_bounds, sundays_between
from litscope.operators import reports
from litscope.operators.coverage import with_covering_runs
from litscope.operators.responses import run_counts
from litscope.operators.search import matching_records, published_between
from litscope.plans.loading import ingest_articles, load_parsed_records, load_records
from litscope.scale.scratch import materialize
from litscope.scale.sizing import run_concurrently
from litscope.schemas import Tables
from litscope.sources.fetch_xml import (
    RECORD_TAG,
    bad_records,
    good_records,
    parse_records,
    split_responses,
    with_source,
)
from litscope.sources.landing import landed_runs, read_landed_responses, read_landing
from litscope.sources.publish import publish_report
from litscope.sources.search_xml import parse_pages
from litscope.sources.store import Store, collect_run_dates

log = logging.getLogger(__name__)


def publish_dashboard(
    pub_info: DataFrame,
    pub_authors: DataFrame,
    output: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite ``<output>/dashboard``, then read it back and return it."""
    return publish_report(
        reports.dashboard(pub_info, pub_authors), output, "dashboard", file_format
    )


def publish_reports(
    history: Tables, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the four reports under ``output``, then publish and return the dashboard derived from them."""
    report_dfs = {
        "pubs_by_month": reports.pubs_by_month(history.pub_info),
        "pubs_by_country": reports.pubs_by_country(history.pub_info),
        "top_authors": reports.top_authors(history.pub_authors),
        "top_keywords": reports.top_keywords(history.pub_keywords),
    }
    months, countries, authors, _ = run_concurrently(
        history.pub_info.sparkSession,
        lambda name: publish_report(report_dfs[name], output, name, file_format),
        report_dfs,
    )
    return publish_report(
        reports.dashboard_panels(months, countries, authors),
        output,
        "dashboard",
        file_format,
    )


def _load_responses(
    store: Store,
    search_responses: DataFrame,
    records: DataFrame,
    fetched_runs: Collection[date],
) -> None:
    """Load the runs that have fetch responses, and store the found and fetched counts for every run."""
    pages, parsed = run_concurrently(
        store.spark,
        materialize,
        [parse_pages(search_responses), parse_records(records)],
    )
    load_parsed_records(store, parsed, fetched_runs)
    runs = store.spark.range(1).select(
        F.explode(F.lit(sorted(fetched_runs)).cast("array<date>")).alias("run_date")
    )
    counts = materialize(run_counts(pages, good_records(parsed), runs))
    run_stats = sorted(counts.collect())
    store.replace_loads(
        {"run_counts": counts, "bad_pages": bad_records(pages)},
        [run.run_date for run in run_stats],
    )
    for run in run_stats:
        log.info("Run %s: %d ids found, %d records fetched", *run)


def weekly_refresh(
    store: Store,
    search_responses: DataFrame,
    fetch_responses: DataFrame,
    output: str,
    file_format: str = "parquet",
    record_tag: str = RECORD_TAG,
) -> DataFrame:
    """Load the API responses, one load per run, republish all reports and return the dashboard."""
    records = split_responses(fetch_responses, record_tag)
    _load_responses(
        store,
        with_source(search_responses),
        records,
        collect_run_dates(fetch_responses),
    )
    return publish_reports(store.read(), output, file_format)


def weekly_refresh_from_files(
    store: Store,
    search_landing: str,
    fetch_landing: str,
    output: str,
    run_dates: Collection[date] | None = None,
    file_format: str = "parquet",
    record_tag: str = RECORD_TAG,
) -> DataFrame:
    """Like :func:`weekly_refresh`, but read raw XML from two landing directories. Defaults to all runs."""
    fetched_runs = landed_runs(store.spark, fetch_landing, run_dates)
    records = read_landing(store.spark, fetch_landing, fetched_runs, record_tag)
    _load_responses(
        store,
        read_landed_responses(store.spark, search_landing, run_dates),
        records,
        fetched_runs,
    )
    return publish_reports(store.read(), output, file_format)


def backfill(
    store: Store, articles: DataFrame, term: str, start_date: date, end_date: date
) -> None:
    """Load the articles matching ``term`` in the inclusive date range, using ``end_date`` as the run date."""
    hits = materialize(
        matching_records(articles, term, published_between(start_date, end_date))
    )
    log.info(
        "Search for %r from %s to %s: %d ids found",
        term,
        start_date,
        end_date,
        hits.count(),
    )
    ingest_articles(store, hits, end_date)


def weekly_refresh_from_catalogue(
    store: Store,
    articles: DataFrame,
    term: str,
    run_date: date,
    output: str,
    file_format: str = "parquet",
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Load the catalogue's matches in the lookback window, republish all reports and return the dashboard."""
    backfill(store, articles, term, *lookback_bounds(run_date, lookback_days))
    return publish_reports(store.read(), output, file_format)


def catch_up_missed_runs(
    store: Store,
    articles: DataFrame,
    term: str,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> list[date]:
    """Backfill all Sunday runs in the range that stored no publications, using one search, and return their dates."""
    store.create()
    missed_runs = sorted(
        set(sundays_between(start_date, end_date)) - store.publications_per_run().keys()
    )
    log.info("Missed Sundays: %s", ", ".join(map(str, missed_runs)) or "none")
    search_dates = {
        sunday - timedelta(days=offset)
        for sunday in missed_runs
        for offset in range(lookback_days + 1)
    }
    hits = matching_records(
        articles, term, F.col("search_date").isin(sorted(search_dates))
    )
    loads = with_covering_runs(hits, lookback_days).where(
        F.col("run_date").isin(missed_runs)
    )
    load_records(store, materialize(loads), missed_runs)
    return missed_runs
