"""Standard reports and dashboard queries over the stored history."""

from pyspark.sql import DataFrame, SparkSession

from litscope.operators import reports
from litscope.plans import weekly
from litscope.queries.sql_fragments import PANEL_SIZE, dashboard_sql
from litscope.scale.scratch import new_scratch_path
from litscope.sources import publish
from litscope.sources.tables import read_table


def pubs_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank journal countries by publication count, with each country's share of the total."""
    return reports.pubs_by_country(read_table(spark, data_dir, "pub_info"))


PUBS_BY_COUNTRY_SQL = """
    SELECT country, count(*) AS n, n / (SELECT count(*) FROM pub_info) AS share,
           row_number() OVER (ORDER BY n DESC, country)::INT AS position
    FROM pub_info GROUP BY country"""


def pubs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publication periods by publication count."""
    return reports.pubs_by_month(read_table(spark, data_dir, "pub_info"))


PUBS_BY_MONTH_SQL = """
    SELECT pub_period, count(*) AS n, row_number() OVER (ORDER BY n DESC, pub_period)::INT AS position
    FROM pub_info GROUP BY pub_period"""


def named_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author rows that have a full name. The author reports count only these rows."""
    return reports.named_authors(read_table(spark, data_dir, "pub_authors"))


NAMED_AUTHORS_SQL = "SELECT * FROM pub_authors WHERE author IS NOT NULL"


def author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorship count and rank for each author name."""
    return reports.author_counts(read_table(spark, data_dir, "pub_authors"))


AUTHOR_COUNTS_SQL = """
    SELECT author, count(*) AS n, row_number() OVER (ORDER BY n DESC, author) AS position,
           min(affiliation) AS affiliation
    FROM pub_authors WHERE author IS NOT NULL GROUP BY author"""


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 author names by authorship count, with one affiliation each."""
    return reports.top_authors(read_table(spark, data_dir, "pub_authors"))


TOP_AUTHORS_SQL = f"""
    SELECT author, position::INT AS position, n, affiliation FROM ({AUTHOR_COUNTS_SQL}) WHERE position <= 10"""


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each stored keyword."""
    return reports.keyword_counts(read_table(spark, data_dir, "pub_keywords"))


KEYWORD_COUNTS_SQL = (
    "SELECT keyword, count(keyword) AS n FROM pub_keywords GROUP BY keyword"
)


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keywords."""
    return reports.top_keywords(read_table(spark, data_dir, "pub_keywords"))


TOP_KEYWORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY n DESC, keyword)::INT AS position, keyword, n
    FROM ({KEYWORD_COUNTS_SQL}) QUALIFY position <= 20"""


def load_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications per load and publication period, to detect loads with unexpected dates."""
    return reports.load_period_counts(read_table(spark, data_dir, "pub_info"))


LOAD_PERIOD_COUNTS_SQL = """
    SELECT run_date, pub_period, count(*) AS n,
           row_number() OVER (PARTITION BY run_date ORDER BY n DESC, pub_period)::INT AS position
    FROM pub_info GROUP BY run_date, pub_period"""


def country_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored publication with the publication count for its country."""
    pub_info = read_table(spark, data_dir, "pub_info")
    return reports.with_country_count(
        pub_info.select("article_id", "run_date", "title", "country")
    )


COUNTRY_WINDOW_COUNT_SQL = """
    SELECT article_id, run_date, title, country, count(*) OVER (PARTITION BY country) AS n FROM pub_info"""


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full author ranking as CSV for tools without Parquet support, and read it back."""
    ranking = reports.author_counts(read_table(spark, data_dir, "pub_authors"))
    return publish.publish_report(
        ranking, new_scratch_path(spark, "site"), "author_counts", "csv"
    )


PUBLISH_REPORT_SQL = AUTHOR_COUNTS_SQL


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the month, country and author panels, and read them back."""
    pub_info, pub_authors = (
        read_table(spark, data_dir, name) for name in ("pub_info", "pub_authors")
    )
    return weekly.publish_dashboard(
        pub_info, pub_authors, new_scratch_path(spark, "site")
    )


PUBLISH_DASHBOARD_SQL = dashboard_sql("pub_info", "pub_authors")


def dashboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard snapshot as of each load, with each entry's rank in the previous snapshot."""
    pub_info, pub_authors = (
        read_table(spark, data_dir, name) for name in ("pub_info", "pub_authors")
    )
    return reports.dashboard_history(pub_info, pub_authors)


DASHBOARD_HISTORY_SQL = f"""
    WITH loads AS (
        SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS earlier FROM pub_info GROUP BY run_date
    ), labels AS (
        SELECT run_date AS stored, 'month' AS panel, pub_period AS label FROM pub_info
        UNION ALL SELECT run_date, 'country', country FROM pub_info
        UNION ALL SELECT run_date, 'author', author FROM pub_authors WHERE author IS NOT NULL
    ), shown AS (
        SELECT run_date, earlier, panel, label, count(*) AS n,
               row_number() OVER (PARTITION BY run_date, panel ORDER BY n DESC, label)::INT AS position
        FROM loads JOIN labels ON stored <= run_date
        GROUP BY run_date, earlier, panel, label QUALIFY position <= {PANEL_SIZE}
    )
    SELECT s.run_date, s.panel, s.position, s.label, s.n, p.position AS previous_position
    FROM shown s LEFT JOIN shown p ON p.run_date = s.earlier AND p.panel = s.panel AND p.label = s.label"""
