"""Streaming jobs. Each runs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators.audits import publications_with_counts, count_rows_per_key
from litscope.queries.sql_fragments import (
    IS_COMPLETE,
    LATEST_ARTICLES,
    PUB_PERIOD,
    RECEIVED_UTC,
)
from litscope.queries.workspace import create_empty_store, create_landing_folder
from litscope.scale.scratch import new_scratch_path
from litscope.sources.landing import stream_landing
from litscope.sources.tables import read_table, stream_table
from litscope.streaming import ingest, monitors, reports


def stream_ingest_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each XML file in the landing folder into the three publication tables exactly once."""
    store = create_empty_store(spark)
    ingest.ingest_xml(
        store, stream_landing(spark, create_landing_folder(spark, data_dir))
    )
    return count_rows_per_key(store.read())


def stream_append_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming articles not yet in the history, deduplicated by article ID."""
    store = create_empty_store(spark)
    existing_pubs = read_table(spark, data_dir, "pub_info")
    ingest.append_new_only(
        store, stream_table(spark, data_dir, "articles"), existing_pubs
    )
    return publications_with_counts(store.read(), "title", "country")


def stream_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest revision of each article, even when records arrive out of order."""
    latest_articles = ingest.keep_latest_revision(
        stream_table(spark, data_dir, "articles"), new_scratch_path(spark, "stream")
    )
    n_authors = F.array_size("authors").alias("n_authors")
    return latest_articles.select(
        "article_id", "received_at", "search_date", "title", "country", n_authors
    )


STREAM_LATEST_REVISION_SQL = f"""
    SELECT article_id, received_at, search_date, title, country, len(authors)::INT AS n_authors FROM {LATEST_ARTICLES}"""


def stream_running_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the published counts by country and by month."""
    return reports.running_report(
        stream_table(spark, data_dir, "articles"), new_scratch_path(spark, "stream")
    )


STREAM_RUNNING_REPORT_SQL = f"""
    SELECT 'country' AS report, country AS label, count(*) AS n FROM articles WHERE {IS_COMPLETE} GROUP BY 2
    UNION ALL SELECT 'month', {PUB_PERIOD}, count(*) FROM articles WHERE {IS_COMPLETE} GROUP BY 2"""


def stream_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the published author and keyword leaderboards."""
    authors, keywords = (
        stream_table(spark, data_dir, name) for name in ("pub_authors", "pub_keywords")
    )
    return reports.leaderboards(authors, keywords, new_scratch_path(spark, "stream"))


STREAM_LEADERBOARDS_SQL = """
    SELECT board, row_number() OVER (PARTITION BY board ORDER BY count(*) DESC, label)::INT AS position,
           label, count(*) AS n
    FROM (SELECT 'author' AS board, author AS label FROM pub_authors
          UNION ALL SELECT 'keyword', keyword FROM pub_keywords)
    WHERE label IS NOT NULL GROUP BY board, label QUALIFY position <= if(board = 'author', 10, 20)"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per matching pair of saved search and incoming article."""
    articles = stream_table(spark, data_dir, "articles")
    searches = read_table(spark, data_dir, "saved_searches")
    return monitors.search_alerts(articles, searches, new_scratch_path(spark, "stream"))


def stream_weekly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and complete records received per country in each window between Sunday runs."""
    return monitors.weekly_arrivals(
        stream_table(spark, data_dir, "articles"), new_scratch_path(spark, "stream")
    )


STREAM_WEEKLY_ARRIVALS_SQL = f"""
    SELECT time_bucket(INTERVAL 7 DAY, {RECEIVED_UTC}, TIMESTAMP '2000-01-02 07:00:00') AS week_start, country,
           count(*) AS n_copies, count(*) FILTER ({IS_COMPLETE}) AS n_complete
    FROM (SELECT DISTINCT * FROM articles) GROUP BY ALL"""


def stream_fetch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which IDs in each run's search results have been fetched, and when."""
    search_stream, fetch_stream = (
        stream_table(spark, data_dir, name)
        for name in ("search_responses", "fetch_responses")
    )
    return monitors.reconcile_fetches(
        search_stream, fetch_stream, new_scratch_path(spark, "stream")
    )
