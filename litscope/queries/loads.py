"""Ingestion jobs. Each returns its output as read back from the store or the published dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.operators.audits import (
    load_sizes,
    publications_with_counts,
    count_rows_per_key,
)
from litscope.operators.copies import latest_copies
from litscope.plans import loading, weekly
from litscope.queries.settings import (
    BACKFILL_RANGE,
    BULK_LOAD_DATE,
    NEXT_RUN_DATE,
    SCHEDULE_RANGE,
    SEARCH_TERM,
)
from litscope.queries.sql_fragments import (
    AUTHOR_ROWS,
    IS_COMPLETE,
    KEYWORD_ROWS,
    LATEST_ARTICLES,
    MATCHES_TERM,
    PUB_PERIOD,
    STORED_COUNTS,
    dashboard_sql,
)
from litscope.queries.workspace import (
    create_store_from_history,
    create_empty_store,
    create_landing_folder,
)
from litscope.scale.scratch import materialize, new_scratch_path
from litscope.sources.store import Store
from litscope.sources.tables import read_table


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly refresh: load the API responses into the history and republish the reports and dashboard."""
    search_df, fetch_df = (
        read_table(spark, data_dir, name)
        for name in ("search_responses", "fetch_responses")
    )
    return weekly.weekly_refresh(
        create_store_from_history(spark, data_dir),
        search_df,
        fetch_df,
        new_scratch_path(spark, "site"),
    )


def weekly_refresh_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly refresh from raw XML files and return the dashboard plus requested and fetched counts per run."""
    store = create_store_from_history(spark, data_dir)
    search_dir, fetch_dir = (
        create_landing_folder(spark, data_dir, name)
        for name in ("search_responses", "fetch_responses")
    )
    dashboard = weekly.weekly_refresh_from_files(
        store, search_dir, fetch_dir, new_scratch_path(spark, "site")
    )
    run_label = F.col("run_date").cast("string").alias("label")
    counts = store.table("run_counts").unpivot(
        run_label, ["requested", "fetched"], "section", "n"
    )
    panels = dashboard.select(F.col("panel").alias("section"), "label", "n", "position")
    return panels.unionByName(counts, allowMissingColumns=True)


def weekly_refresh_from_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly refresh against the local catalogue instead of the API."""
    store = create_store_from_history(spark, data_dir)
    articles = read_table(spark, data_dir, "articles")
    return weekly.weekly_refresh_from_catalogue(
        store, articles, SEARCH_TERM, NEXT_RUN_DATE, new_scratch_path(spark, "site")
    )


WEEKLY_REFRESH_FROM_CATALOGUE_SQL = f"""
    WITH hits AS (
        SELECT * FROM {LATEST_ARTICLES}
        WHERE {IS_COMPLETE} AND {MATCHES_TERM} AND search_date BETWEEN DATE '2021-12-26' AND DATE '2022-01-02'
    ), all_info AS (
        SELECT country, pub_period FROM pub_info WHERE run_date <> DATE '2022-01-02'
        UNION ALL SELECT country, {PUB_PERIOD} FROM hits
    ), all_authors AS (
        SELECT author, affiliation FROM pub_authors WHERE run_date <> DATE '2022-01-02'
        UNION ALL SELECT e.fore_name || ' ' || e.last_name, e.affiliations[-1]
                  FROM (SELECT unnest(authors) AS e FROM hits)
    ) {dashboard_sql("all_info", "all_authors")}"""


def initial_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store with the first twelve months of publications matching the search term."""
    store = create_empty_store(spark)
    weekly.backfill(
        store, read_table(spark, data_dir, "articles"), SEARCH_TERM, *BACKFILL_RANGE
    )
    return publications_with_counts(store.read(), "title", "abstract", "country")


INITIAL_BACKFILL_SQL = f"""
    SELECT article_id, title, abstract_sections[1] AS abstract, country,
           {AUTHOR_ROWS} AS author_rows, {KEYWORD_ROWS} AS keyword_rows
    FROM {LATEST_ARTICLES}
    WHERE {IS_COMPLETE} AND {MATCHES_TERM} AND search_date BETWEEN DATE '2020-03-01' AND DATE '2021-03-01'"""


def catch_up_missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scheduled weekly runs that are missing from the history."""
    store = create_store_from_history(spark, data_dir)
    missed_run_dates = weekly.catch_up_missed_runs(
        store, read_table(spark, data_dir, "articles"), SEARCH_TERM, *SCHEDULE_RANGE
    )
    return count_rows_per_key(store.read(missed_run_dates)).drop("info_rows")


CATCH_UP_MISSED_RUNS_SQL = f"""
    SELECT run_date, article_id, {AUTHOR_ROWS} AS author_rows, {KEYWORD_ROWS} AS keyword_rows
    FROM (SELECT DATE '2021-03-07' + 7 * range::INT AS run_date FROM range(52)
          EXCEPT SELECT run_date FROM pub_info)
    JOIN {LATEST_ARTICLES} ON search_date BETWEEN run_date - 7 AND run_date
    WHERE {IS_COMPLETE} AND {MATCHES_TERM}"""


def load_fetched_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a landing folder of XML responses into an empty store, quarantining invalid records."""
    store = create_empty_store(spark)
    loading.load_fetched_xml(store, create_landing_folder(spark, data_dir))
    return count_rows_per_key(store.read())


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every complete catalogue record to the history as a single load, without deduplicating."""
    store = create_store_from_history(spark, data_dir)
    loading.ingest_articles(
        store, read_table(spark, data_dir, "articles"), BULK_LOAD_DATE
    )
    return count_rows_per_key(store.read())


INGEST_ARTICLES_SQL = f"""
    SELECT * FROM {STORED_COUNTS} WHERE run_date <> DATE '2022-04-03'
    UNION ALL
    SELECT DATE '2022-04-03', article_id, count(*), sum({AUTHOR_ROWS})::BIGINT, sum({KEYWORD_ROWS})::BIGINT
    FROM articles WHERE {IS_COMPLETE} GROUP BY article_id"""


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after its first table, then resume and rerun it without losing or duplicating rows."""
    path = create_store_from_history(spark, data_dir).path
    batch = materialize(latest_copies(read_table(spark, data_dir, "articles")))
    loading.resume_load(Store(spark, path), batch, BULK_LOAD_DATE, tables=["pub_info"])
    loading.resume_load(Store(spark, path), batch, BULK_LOAD_DATE)
    loading.resume_load(Store(spark, path), batch, BULK_LOAD_DATE)
    return load_sizes(Store(spark, path).read())


RESUME_INTERRUPTED_LOAD_SQL = f"""
    WITH counts AS (
        SELECT * FROM {STORED_COUNTS} WHERE run_date <> DATE '2022-04-03'
        UNION ALL
        SELECT DATE '2022-04-03', article_id, 1, {AUTHOR_ROWS}, {KEYWORD_ROWS} FROM {LATEST_ARTICLES} WHERE {IS_COMPLETE}
    )
    SELECT table_name, run_date, sum(n)::BIGINT AS n_rows, count(*) AS n_articles
    FROM (SELECT run_date, unnest(['pub_info', 'pub_authors', 'pub_keywords']) AS table_name,
                 unnest([info_rows, author_rows, keyword_rows]) AS n FROM counts)
    WHERE n > 0 GROUP BY ALL"""


def append_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the articles not yet in the history, deduplicated by article ID."""
    store = create_store_from_history(spark, data_dir)
    loading.append_new_only(
        store, read_table(spark, data_dir, "articles"), BULK_LOAD_DATE
    )
    return publications_with_counts(store.read([BULK_LOAD_DATE]), "title", "country")


APPEND_NEW_ONLY_SQL = f"""
    SELECT article_id, title, country, {AUTHOR_ROWS} AS author_rows, {KEYWORD_ROWS} AS keyword_rows
    FROM articles
    WHERE {IS_COMPLETE} AND article_id NOT IN (SELECT article_id FROM pub_info WHERE run_date <> DATE '2022-04-03')
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at DESC) = 1"""
