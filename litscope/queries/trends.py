"""Monthly trends for countries, keywords and author cohorts."""

from pyspark.sql import DataFrame, SparkSession

from litscope.operators import trends
from litscope.sources.tables import read_table


def country_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly article counts per country, with running total, moving average and monthly share."""
    return trends.country_month_trend(read_table(spark, data_dir, "pub_info"))


COUNTRY_MONTH_TREND_SQL = """
    WITH months AS (
        SELECT country, unnest(generate_series(min(pub_month), max(pub_month), INTERVAL 1 MONTH))::DATE AS pub_month
        FROM pub_info GROUP BY country
    ), counts AS (
        SELECT country, pub_month, count(DISTINCT article_id) AS n
        FROM months LEFT JOIN pub_info USING (country, pub_month) GROUP BY ALL
    )
    SELECT country, pub_month, n, (sum(n) OVER w)::BIGINT AS running_n,
           avg(n) OVER (w ROWS 2 PRECEDING) AS moving_mean,
           n / nullif(sum(n) OVER (PARTITION BY pub_month), 0) AS share
    FROM counts WINDOW w AS (PARTITION BY country ORDER BY pub_month)"""


def forecast_country_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's article counts for the next three months using linear regression."""
    return trends.forecast_country_volume(read_table(spark, data_dir, "pub_info"))


FORECAST_COUNTRY_VOLUME_SQL = """
    WITH months AS (
        SELECT country, unnest(generate_series((SELECT min(pub_month) FROM pub_info),
                                               (SELECT max(run_date) FROM pub_info), INTERVAL 1 MONTH)) AS pub_month
        FROM pub_info GROUP BY country
    ), counts AS (
        SELECT country, pub_month AS month, row_number() OVER (PARTITION BY country ORDER BY pub_month) AS x,
               count(DISTINCT article_id) AS y
        FROM months LEFT JOIN pub_info USING (country, pub_month) GROUP BY country, pub_month
    )
    SELECT country, (last_month + to_months(ahead))::DATE AS pub_month,
           greatest(round(intercept + slope * (last_x + ahead), 6), 0) AS forecast
    FROM (SELECT country, max(month) AS last_month, max(x) AS last_x, regr_slope(y, x) AS slope,
                 regr_intercept(y, x) AS intercept, unnest([1, 2, 3]) AS ahead
          FROM counts GROUP BY country HAVING count(*) > 1)"""


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 keywords by month-over-month growth."""
    return trends.rising_keywords(
        read_table(spark, data_dir, "pub_info"),
        read_table(spark, data_dir, "pub_keywords"),
    )


RISING_KEYWORDS_SQL = """
    WITH counts AS (
        SELECT pub_month, keyword, count(DISTINCT article_id) AS n
        FROM pub_keywords JOIN pub_info USING (article_id, run_date)
        WHERE keyword IS NOT NULL AND pub_month IS NOT NULL GROUP BY ALL
    ), compared AS (
        SELECT c.*, coalesce(b.n, 0) AS n_before, (c.n + 1) / (n_before + 1) AS growth
        FROM counts c LEFT JOIN counts b ON b.keyword = c.keyword AND b.pub_month = c.pub_month - INTERVAL 1 MONTH
    )
    SELECT pub_month,
           row_number() OVER (PARTITION BY pub_month ORDER BY growth DESC, n DESC, keyword)::INT AS position,
           keyword, n, n_before, growth
    FROM compared WHERE n > n_before QUALIFY position <= 20"""


def author_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group author names into cohorts by first publication month, and compute active counts and retention."""
    return trends.author_cohorts(
        read_table(spark, data_dir, "pub_info"),
        read_table(spark, data_dir, "pub_authors"),
    )


AUTHOR_COHORTS_SQL = """
    SELECT cohort_month, datediff('month', cohort_month, pub_month)::INT AS months_since,
           count(DISTINCT author) AS n_active,
           n_active / first_value(n_active) OVER (PARTITION BY cohort_month ORDER BY pub_month) AS retention
    FROM (SELECT author, pub_month, min(pub_month) OVER (PARTITION BY author) AS cohort_month
          FROM pub_authors JOIN pub_info USING (article_id, run_date)
          WHERE author IS NOT NULL AND pub_month IS NOT NULL)
    GROUP BY cohort_month, pub_month"""
