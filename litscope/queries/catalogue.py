"""Queries that flatten, validate and fetch catalogue records, and track their revisions."""

from pyspark.sql import DataFrame, SparkSession

from litscope.operators import copies, coverage, normalize
from litscope.plans import intake
from litscope.queries.settings import SCHEDULE_RANGE
from litscope.queries.sql_fragments import (
    IS_COMPLETE,
    EARLIEST_ARTICLES,
    LATEST_ARTICLES,
    MONTHS,
    PUB_MONTH,
    PUB_PERIOD,
    RECEIVED_UTC,
)
from litscope.scale.scratch import new_scratch_path
from litscope.sources.publish import write_table
from litscope.sources.tables import read_table

_FIRST_RUNS = f"""(
    SELECT *, {RECEIVED_UTC} AS arrival, arrival::DATE + (7 - isodow(arrival))::INT AS sunday,
           if(arrival <= sunday + INTERVAL 7 HOUR, sunday, sunday + 7) AS first_run
    FROM {EARLIEST_ARTICLES})"""


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records that pass the completeness check, with their full nested schema."""
    return normalize.filter_complete_records(read_table(spark, data_dir, "articles"))


COMPLETE_RECORDS_SQL = f"SELECT * FROM articles WHERE {IS_COMPLETE}"


def pub_info_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one publication row per complete record."""
    return normalize.pub_info_rows(
        normalize.filter_complete_records(read_table(spark, data_dir, "articles"))
    )


PUB_INFO_TABLE_SQL = f"""
    SELECT article_id, title, abstract_sections[1] AS abstract, country,
           {PUB_PERIOD} AS pub_period, {PUB_MONTH} AS pub_month
    FROM articles WHERE {IS_COMPLETE}"""


def authors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per author entry of each complete record."""
    return normalize.author_rows(
        normalize.filter_complete_records(read_table(spark, data_dir, "articles"))
    )


AUTHORS_TABLE_SQL = f"""
    SELECT article_id, title, e.fore_name || ' ' || e.last_name AS author, e.affiliations[-1] AS affiliation
    FROM (SELECT article_id, title, unnest(if(len(authors) > 0, authors, [NULL])) AS e
          FROM articles WHERE {IS_COMPLETE})"""


def keywords_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lowercased keyword of each complete record."""
    return normalize.keyword_rows(
        normalize.filter_complete_records(read_table(spark, data_dir, "articles"))
    )


KEYWORDS_TABLE_SQL = f"""
    SELECT article_id, title, lower(unnest(if(len(entries) > 0, entries, [NULL]))) AS keyword
    FROM (SELECT article_id, title, unnest(if(len(keyword_lists) > 0, keyword_lists, [NULL])) AS entries
          FROM articles WHERE {IS_COMPLETE})"""


def author_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the author entries of every source record, with name parts and affiliations as columns."""
    return normalize.author_entries(
        read_table(spark, data_dir, "articles"), carry=["received_at"]
    )


AUTHOR_FIELDS_SQL = """
    SELECT article_id, author_no::INT AS author_no, e.last_name, e.fore_name, e.collective_name, e.identifier,
           e.affiliations, received_at
    FROM (SELECT article_id, received_at, generate_subscripts(authors, 1) AS author_no,
                 unnest(if(len(authors) > 0, authors, [NULL])) AS e
          FROM articles)"""


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete and rejected records to separate partitions, and return each record's missing fields."""
    validated = intake.validate_articles(
        read_table(spark, data_dir, "articles"), new_scratch_path(spark, "validation")
    )
    return validated.select(
        "article_id", "received_at", "complete", "complete_with_keywords", "missing"
    )


VALIDATE_ARTICLES_SQL = f"""
    SELECT article_id, received_at, {IS_COMPLETE} AS complete,
           {IS_COMPLETE} AND coalesce(len(keyword_lists), 0) > 0 AS complete_with_keywords,
           concat_ws(',', if(title IS NULL, 'title', NULL), if(issue_date IS NULL, 'issue_date', NULL),
                     if(authors IS NULL, 'authors', NULL), if(abstract_sections[1] IS NULL, 'abstract', NULL),
                     if(country IS NULL, 'country', NULL)) AS missing
    FROM articles"""


def fetch_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full record for every known id in each request."""
    return intake.fetch_requested_articles(
        read_table(spark, data_dir, "articles"),
        read_table(spark, data_dir, "id_requests"),
    )


FETCH_BY_IDS_SQL = f"""
    SELECT request_id, article_id, title, abstract_sections, country, issue_date, authors, keyword_lists
    FROM (SELECT DISTINCT * FROM id_requests) JOIN {LATEST_ARTICLES} USING (article_id)"""


def article_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each record, with its validity interval and changed fields."""
    versions = copies.revision_history(read_table(spark, data_dir, "articles"))
    return write_table(versions, new_scratch_path(spark, "revisions"), "versions")


ARTICLE_REVISION_HISTORY_SQL = """
    WITH compared AS (
        SELECT article_id, received_at, row_number() OVER w AS copy_no, concat_ws(',',
            if(title IS DISTINCT FROM lag(title) OVER w, 'title', NULL),
            if(abstract_sections IS DISTINCT FROM lag(abstract_sections) OVER w, 'abstract_sections', NULL),
            if(country IS DISTINCT FROM lag(country) OVER w, 'country', NULL),
            if(issue_date IS DISTINCT FROM lag(issue_date) OVER w, 'issue_date', NULL),
            if(authors IS DISTINCT FROM lag(authors) OVER w, 'authors', NULL),
            if(keyword_lists IS DISTINCT FROM lag(keyword_lists) OVER w, 'keyword_lists', NULL)) AS differing
        FROM articles WINDOW w AS (PARTITION BY article_id ORDER BY received_at)
    )
    SELECT article_id, (row_number() OVER v)::INT AS version, received_at AS valid_from,
           lead(received_at) OVER v AS valid_to, if(copy_no = 1, '', differing) AS changed
    FROM compared WHERE copy_no = 1 OR differing <> ''
    WINDOW v AS (PARTITION BY article_id ORDER BY received_at)"""


def weekly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled Sunday runs whose lookback window covers each article."""
    return coverage.weekly_windows(
        read_table(spark, data_dir, "articles"), *SCHEDULE_RANGE
    )


WEEKLY_WINDOWS_SQL = f"""
    SELECT run_date, article_id, strftime(run_date - 7, '%Y/%m/%d') AS min_date,
           strftime(run_date, '%Y/%m/%d') AS max_date
    FROM (SELECT DATE '2021-03-07' + 7 * range::INT AS run_date FROM range(52))
    JOIN {LATEST_ARTICLES} ON search_date BETWEEN run_date - 7 AND run_date"""


def missed_by_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving or undated articles that a seven-day lookback window misses."""
    return coverage.missed_by_weekly_runs(read_table(spark, data_dir, "articles"))


MISSED_BY_WEEKLY_RUNS_SQL = f"""
    SELECT article_id, if(search_date IS NULL, 'undated', 'late') AS reason, first_run,
           (first_run - search_date)::INT AS lookback_days
    FROM {_FIRST_RUNS} WHERE search_date IS NULL OR first_run - search_date > 7"""


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of dated articles that the weekly runs would cover for each lookback length."""
    return coverage.lookback_coverage(read_table(spark, data_dir, "articles"))


LOOKBACK_COVERAGE_SQL = f"""
    SELECT greatest(first_run - search_date, 7 - isodow(search_date))::INT AS lookback_days, count(*) AS n_articles,
           sum(n_articles) OVER (ORDER BY lookback_days) / sum(n_articles) OVER () AS share_caught
    FROM {_FIRST_RUNS} WHERE search_date IS NOT NULL GROUP BY lookback_days"""


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the arrival delay in days per country, to help size the lookback window."""
    return coverage.arrival_delay_quantiles(read_table(spark, data_dir, "articles"))


def recover_issue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each article's publication month from its issue date, falling back to free text, then the search date."""
    return coverage.recover_issue_months(read_table(spark, data_dir, "articles"))


RECOVER_ISSUE_MONTHS_SQL = f"""
    WITH parts AS (
        SELECT article_id, search_date, [lower(m) FOR m IN {MONTHS}] AS names,
               nullif(try_cast(regexp_extract(issue_date.year, '^[0-9]{{4}}$') AS INT), 0) AS y,
               coalesce(try_cast(regexp_extract(issue_date.month, '^[0-9]{{1,2}}$') AS INT),
                        list_position(names, lower(issue_date.month[:3]))) AS m,
               nullif(try_cast(regexp_extract(issue_date.free_text, '^([0-9]{{4}}) ', 1) AS INT), 0) AS text_y,
               list_position(names, lower(issue_date.free_text[6:8])) AS text_m
        FROM {LATEST_ARTICLES}
    ), months AS (
        SELECT *, make_date(y, if(m BETWEEN 1 AND 12, m, NULL), 1) AS issue, make_date(text_y, text_m, 1) AS free
        FROM parts
    )
    SELECT article_id, coalesce(issue, free, date_trunc('month', search_date)::DATE) AS pub_month,
           CASE WHEN issue IS NOT NULL THEN 'issue' WHEN free IS NOT NULL THEN 'free_text'
                WHEN search_date IS NOT NULL THEN 'search_date' ELSE 'none' END AS source
    FROM months"""


def journal_drop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's rate of articles dropped as incomplete, with counts by missing field."""
    return coverage.journal_drop_rates(read_table(spark, data_dir, "articles"))


JOURNAL_DROP_RATES_SQL = f"""
    SELECT journal, count(*) AS n_articles, count(*) - count(title) AS no_title,
           count(*) - count(issue_date) AS no_issue_date, count(*) - count(authors) AS no_authors,
           count(*) - count(abstract_sections[1]) AS no_abstract, count(*) - count(country) AS no_country,
           count(*) FILTER (NOT {IS_COMPLETE}) AS n_dropped, n_dropped / n_articles AS drop_share
    FROM {LATEST_ARTICLES} GROUP BY journal"""
