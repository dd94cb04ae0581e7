"""Check that approximate aggregations match the exact values within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from litscope.operators import estimates
from litscope.queries import authors, catalogue, subjects
from litscope.queries.sql_fragments import EARLIEST_ARTICLES, RECEIVED_UTC
from tests.support.rows import SUNDAY, collect_dicts, read_rows, run_sql, collect_tuples

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)


@parametrize_datasets
def test_distinct_authors(spark, data_dir):
    statement = """
        SELECT country, pub_period, count(DISTINCT author) AS n
        FROM pub_authors JOIN pub_info USING (article_id, run_date)
        WHERE author IS NOT NULL GROUP BY CUBE (country, pub_period)"""
    exact = {
        (row["country"], row["pub_period"]): row["n"]
        for row in run_sql(statement, data_dir)
    }
    estimated = collect_tuples(authors.approx_distinct_authors(spark, data_dir))
    assert len(estimated) == len(exact)
    assert {(country, period): n for country, period, n in estimated} == pytest.approx(
        exact, rel=0.05
    )


def test_distinct_authors_when_cardinality_far_exceeds_sketch_size(spark):
    df = spark.range(300_000).select(
        (F.col("id") % 1000).cast("string").alias("article_id"),
        F.lit(SUNDAY).alias("run_date"),
        F.col("id").cast("string").alias("author"),
        (F.col("id") % 2).cast("string").alias("country"),
        F.lit("2021-03").alias("pub_period"),
    )
    for country, _, n in collect_tuples(estimates.distinct_authors(df, df)):
        assert n == pytest.approx(150_000 if country else 300_000, rel=0.05)


def assert_frequent_word_estimates(estimated: dict, exact: Counter) -> None:
    total = exact.total()
    assert {word for word, n in exact.items() if n >= 0.002 * total} <= estimated.keys()
    assert all(
        exact[word] >= 0.001 * total and abs(n - exact[word]) <= 0.001 * total
        for word, n in estimated.items()
    )


@parametrize_datasets
def test_frequent_keywords(spark, data_dir):
    exact = Counter(
        row["keyword"]
        for row in read_rows(data_dir, "pub_keywords")
        if row["keyword"] is not None
    )
    assert_frequent_word_estimates(
        dict(collect_tuples(subjects.approx_frequent_keywords(spark, data_dir))), exact
    )


def test_frequent_keywords_at_threshold_among_many_rare_keywords(spark):
    offset = F.col("id") % 1000
    keyword = (
        F.when(offset < 2, "spread")
        .when(F.col("id") < 1004, "early")
        .when(F.col("id") % 1010 == 5, "too rare")
    )
    df = spark.range(500_000, numPartitions=20).select(
        keyword.otherwise(F.col("id").cast("string")).alias("keyword")
    )
    estimated = dict(collect_tuples(estimates.frequent_keywords(df)))
    assert estimated.keys() == {"spread", "early"}
    assert_frequent_word_estimates(
        estimated, Counter(df.toArrow()["keyword"].to_pylist())
    )


@parametrize_datasets
def test_arrival_delay_quantiles(spark, data_dir):
    delays_by_country = defaultdict(list)
    statement = f"SELECT country, {RECEIVED_UTC}::DATE - search_date AS delay FROM {EARLIEST_ARTICLES} WHERE delay IS NOT NULL"
    for row in run_sql(statement, data_dir):
        delays_by_country[row["country"]].append(row["delay"])
    result = collect_dicts(catalogue.approx_arrival_delay(spark, data_dir))
    assert {row["country"]: row["n_articles"] for row in result} == {
        country: len(delays) for country, delays in delays_by_country.items()
    }
    for row in result:
        delays = delays_by_country[row["country"]]
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in delays
            assert (
                sum(delay < row[column] for delay in delays) / len(delays)
                <= quantile + 0.005
            )
            assert (
                sum(delay <= row[column] for delay in delays) / len(delays)
                >= quantile - 0.005
            )
