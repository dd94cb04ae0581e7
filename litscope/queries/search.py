"""Catalogue search queries: single-term search, saved searches and the inverted index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions.dates import lookback_bounds
from litscope.operators import saved_searches, search
from litscope.operators.copies import filter_latest_copies
from litscope.plans.intake import validate_searches
from litscope.plans.search_index import SearchIndex
from litscope.queries.settings import BACKFILL_RANGE, NEXT_RUN_DATE, SEARCH_TERM
from litscope.queries.sql_fragments import (
    IS_COMPLETE,
    LATEST_ARTICLES,
    MATCHES_TERM,
    PANEL_SIZE,
    PUB_PERIOD,
    TOKENS,
    saved_search_hits_sql,
    tokenize_sql,
)
from litscope.scale.scratch import new_scratch_path
from litscope.sources.publish import publish_report
from litscope.sources.tables import read_table


def _read_articles_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    searches = validate_searches(
        read_table(spark, data_dir, "saved_searches"),
        new_scratch_path(spark, "searches"),
    )
    return read_table(spark, data_dir, "articles"), searches


def _ranked_hits_sql(searches: str) -> str:
    return f"""
        WITH corpus AS (
            SELECT search_id, article_id, tokens, list_distinct({tokenize_sql("term")}) AS wanted,
                   count(*) OVER (PARTITION BY search_id) AS n,
                   avg(len(tokens)) OVER (PARTITION BY search_id) AS mean_length
            FROM {searches} JOIN (SELECT *, {TOKENS} AS tokens FROM {LATEST_ARTICLES})
              ON search_date BETWEEN min_date AND max_date
        ), counted AS (
            SELECT *, len([t FOR t IN tokens IF t = token]) AS tf
            FROM (SELECT *, unnest(wanted) AS token FROM corpus)
        ), scored AS (
            SELECT search_id, article_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
                                              / (tf + 1.2 * (0.25 + 0.75 * len(tokens) / mean_length))) AS score
            FROM (SELECT *, count(*) FILTER (tf > 0) OVER (PARTITION BY search_id, token) AS df FROM counted)
            GROUP BY search_id, article_id HAVING min(tf) > 0
        )
        SELECT search_id, article_id,
               row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, article_id)::INT
                   AS position, score
        FROM scored QUALIFY position <= 100000"""


def _ranked_term_hits_sql(min_date: str, max_date: str) -> str:
    search_sql = f"(SELECT 1 AS search_id, 'COVID-19 vaccine' AS term, DATE '{min_date}' AS min_date, DATE '{max_date}' AS max_date)"
    return f"SELECT article_id, position, score FROM ({_ranked_hits_sql(search_sql)})"


def published_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles in the next weekly run's date range, regardless of subject."""
    in_range = search.published_between(*lookback_bounds(NEXT_RUN_DATE))
    return filter_latest_copies(
        read_table(spark, data_dir, "articles"), in_range, "search_date", "title"
    )


PUBLISHED_BETWEEN_SQL = f"""
    SELECT article_id, search_date, title FROM {LATEST_ARTICLES}
    WHERE search_date BETWEEN DATE '2021-12-26' AND DATE '2022-01-02'"""


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles containing every token of the search term, with no date filter, ranking or limit."""
    hits = search.matching_records(
        read_table(spark, data_dir, "articles"), SEARCH_TERM, published=F.lit(True)
    )
    return hits.select("article_id", "search_date", "title")


MATCH_TERMS_SQL = (
    f"SELECT article_id, search_date, title FROM {LATEST_ARTICLES} WHERE {MATCHES_TERM}"
)


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article IDs that the next weekly run would find, ranked by relevance."""
    return search.search(
        read_table(spark, data_dir, "articles"),
        SEARCH_TERM,
        *lookback_bounds(NEXT_RUN_DATE),
    )


SEARCH_ARTICLES_SQL = _ranked_term_hits_sql("2021-12-26", "2022-01-02")


def match_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each saved search."""
    return saved_searches.match_saved_searches(
        *_read_articles_and_searches(spark, data_dir)
    )


MATCH_SAVED_SEARCHES_SQL = f"SELECT search_id, article_id, search_date FROM {saved_search_hits_sql(LATEST_ARTICLES)}"


def rank_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved search's hits by BM25 relevance score."""
    return saved_searches.rank_saved_searches(
        *_read_articles_and_searches(spark, data_dir)
    )


RANK_SAVED_SEARCHES_SQL = _ranked_hits_sql("saved_searches")


def saved_search_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the month, country and author panels for every saved search, and read them back."""
    panels = saved_searches.saved_search_dashboards(
        *_read_articles_and_searches(spark, data_dir)
    )
    return publish_report(panels, new_scratch_path(spark, "site"), "search_dashboards")


SAVED_SEARCH_DASHBOARDS_SQL = f"""
    WITH hits AS (SELECT * FROM {saved_search_hits_sql(LATEST_ARTICLES)} WHERE {IS_COMPLETE})
    SELECT search_id, panel,
           row_number() OVER (PARTITION BY search_id, panel ORDER BY count(*) DESC, label)::INT AS position,
           label, count(*) AS n
    FROM (SELECT search_id, 'month' AS panel, {PUB_PERIOD} AS label FROM hits
          UNION ALL SELECT search_id, 'country', country FROM hits
          UNION ALL SELECT search_id, 'author', unnest([e.fore_name || ' ' || e.last_name FOR e IN authors])
                    FROM hits)
    WHERE label IS NOT NULL GROUP BY search_id, panel, label QUALIFY position <= {PANEL_SIZE}"""


def _build_temp_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    index = SearchIndex(spark, new_scratch_path(spark, "index"))
    index.build(read_table(spark, data_dir, "articles"))
    return index


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index and read back all of its entries."""
    return _build_temp_index(spark, data_dir).entries()


BUILD_SEARCH_INDEX_SQL = f"""
    SELECT token, article_id, count(*) AS tf, (sum(tf) OVER (PARTITION BY article_id))::BIGINT AS article_length,
           count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT article_id, unnest({TOKENS}) AS token FROM {LATEST_ARTICLES}) GROUP BY token, article_id"""


def search_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, then use it to rank hits in the backfill date range without rescanning the text."""
    return _build_temp_index(spark, data_dir).search(SEARCH_TERM, *BACKFILL_RANGE)


SEARCH_FROM_INDEX_SQL = _ranked_term_hits_sql("2020-03-01", "2021-03-01")
