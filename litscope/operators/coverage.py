"""Catalogue coverage of the weekly runs, including missed and dropped articles."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.functions.dates import (
    BOUND_FORMAT,
    LOOKBACK_DAYS,
    covering_run_dates,
    parse_free_text_month,
    parse_month_lenient,
    next_run_date,
    sunday_on_or_after,
    utc_date,
)
from litscope.functions.records import missing_field_conditions, is_complete
from litscope.operators.copies import get_earliest_copies, latest_copies

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_covering_runs(df: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Explode each record into one row per Sunday ``run_date`` whose lookback covers it, avoiding a range join."""
    return df.withColumn(
        "run_date", F.explode(covering_run_dates("search_date", lookback_days))
    )


def weekly_windows(
    articles: DataFrame,
    first_run: date,
    last_run: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return one row per covered article for each Sunday run in the range, with the window bounds as strings."""
    article_dates = latest_copies(
        articles.select("article_id", "received_at", "search_date")
    )
    return (
        with_covering_runs(article_dates, lookback_days)
        .where(F.col("run_date").between(first_run, last_run))
        .select(
            "run_date",
            "article_id",
            F.date_format(F.date_sub("run_date", lookback_days), BOUND_FORMAT).alias(
                "min_date"
            ),
            F.date_format("run_date", BOUND_FORMAT).alias("max_date"),
        )
    )


def missed_by_weekly_runs(
    articles: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return articles whose first copy is undated or too late for the lookback window, with the required lookback."""
    first_run = next_run_date("received_at")
    required_lookback = F.datediff(first_run, "search_date")
    reason = F.when(required_lookback.isNull(), "undated").when(
        required_lookback > lookback_days, "late"
    )
    return (
        get_earliest_copies(articles)
        .select(
            "article_id",
            reason.alias("reason"),
            first_run.alias("first_run"),
            required_lookback.alias("lookback_days"),
        )
        .where(F.col("reason").isNotNull())
    )


def lookback_coverage(articles: DataFrame) -> DataFrame:
    """Compute the cumulative share of dated articles covered at each required lookback.

    An article's required lookback is measured from the first run by which it has both arrived and been published.
    """
    first_eligible_run = F.greatest(
        next_run_date("received_at"), sunday_on_or_after("search_date")
    )
    required_lookback = F.datediff(first_eligible_run, "search_date")
    # There is one row per lookback length, so the date range bounds the size of these unpartitioned windows.
    cumulative_count = F.sum("n_articles").over(Window.orderBy("lookback_days"))
    return (
        get_earliest_copies(articles)
        .where(F.col("search_date").isNotNull())
        .groupBy(required_lookback.alias("lookback_days"))
        .agg(F.count("*").alias("n_articles"))
        .withColumn(
            "share_caught",
            cumulative_count / F.sum("n_articles").over(Window.partitionBy()),
        )
    )


def arrival_delay_quantiles(articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of the days from publication to first arrival, per country. Rank error is 1/accuracy."""
    delay = F.datediff(utc_date("received_at"), "search_date")
    quantiles = F.percentile_approx(delay, list(DELAY_QUANTILES.values()), accuracy)
    return (
        get_earliest_copies(articles)
        .where(F.col("search_date").isNotNull())
        .groupBy("country")
        .agg(
            F.count("*").alias("n_articles"),
            *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        )
    )


def recover_issue_months(articles: DataFrame) -> DataFrame:
    """Return each article's publication month from the first source that provides one, and that source's name."""
    months = {
        "issue": parse_month_lenient(
            F.col("issue_date.year"), F.col("issue_date.month")
        ),
        "free_text": parse_free_text_month(F.col("issue_date.free_text")),
        "search_date": F.trunc("search_date", "month"),
    }
    source = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in months), F.lit("none")
    )
    return (
        latest_copies(articles)
        .select("article_id", *(month.alias(name) for name, month in months.items()))
        .select(
            "article_id", F.coalesce(*months).alias("pub_month"), source.alias("source")
        )
    )


def journal_drop_rates(articles: DataFrame) -> DataFrame:
    """Compute the number and share of articles a load would drop per journal, with counts by missing field."""
    flags = {
        f"no_{field}": is_missing
        for field, is_missing in missing_field_conditions().items()
    } | {"n_dropped": ~is_complete()}
    flagged_articles = articles.withColumns(flags).select(
        "article_id", "received_at", "journal", *flags
    )
    return (
        latest_copies(flagged_articles)
        .groupBy("journal")
        .agg(
            F.count("*").alias("n_articles"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
        .withColumn("drop_share", F.col("n_dropped") / F.col("n_articles"))
    )
