"""Streaming jobs that monitor incoming data.

State is kept in tables rather than the streaming state store, and each micro-batch is aggregated map-side
before the shuffle. This prevents a long history or a burst of duplicates from overloading a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions.dates import run_week_start
from litscope.functions.records import is_complete
from litscope.functions.text import article_text, tokens
from litscope.operators.responses import first_sightings, sightings
from litscope.operators.saved_searches import SearchSet
from litscope.plans.intake import validate_searches
from litscope.scale.scratch import materialize
from litscope.scale.sieve import prefilter_by_keys
from litscope.sources.fetch_xml import (
    RECORD_TAG,
    good_records,
    parse_ids,
    split_responses,
)
from litscope.sources.search_xml import listings, parse_pages
from litscope.streaming.increments import AppendTable, UpsertTable, process_available


def search_alerts(articles: DataFrame, searches: DataFrame, output: str) -> DataFrame:
    """Append one alert to ``<output>/alerts`` per saved search and article with at least one matching copy.

    Each batch partition contains only new alerts. Returns all alerts raised so far.
    """
    name = "alerts"
    join_keys = ["search_id", "article_id"]
    search_set = SearchSet.of(validate_searches(searches, output))
    alerts_table = AppendTable(
        articles.sparkSession,
        f"{output}/{name}",
        "search_id bigint, article_id string, received_at timestamp",
    )

    def raise_alerts(copies: DataFrame, batch_id: int) -> None:
        hits = search_set.hits(materialize(copies.where(F.size("tokens") > 0)))
        matches = materialize(
            hits.groupBy(*join_keys).agg(F.min("received_at").alias("received_at"))
        )
        existing_alerts = prefilter_by_keys(
            alerts_table.read(before=batch_id), matches, join_keys
        )
        alerts_table.append(matches.join(existing_alerts, join_keys, "anti"), batch_id)

    relevant_tokens = search_set.wanted(tokens(article_text())).alias("tokens")
    candidates = articles.where(search_set.dates).select(
        "article_id", "received_at", "search_date", relevant_tokens
    )
    process_available(candidates, raise_alerts, output, name)
    return alerts_table.read()


def _accumulate_counts(totals: DataFrame, copies: DataFrame) -> DataFrame:
    """Add the counts from ``copies`` to the weekly totals."""
    deltas = copies.select(
        run_week_start(F.timestamp_micros("micros")).alias("week_start"),
        "country",
        F.lit(1).alias("n_copies"),
        F.col("complete").cast("int").alias("n_complete"),
    )
    return (
        totals.unionByName(deltas)
        .groupBy("week_start", "country")
        .agg(
            F.sum("n_copies").alias("n_copies"), F.sum("n_complete").alias("n_complete")
        )
    )


def _get_latest_counts(totals: DataFrame) -> DataFrame:
    """Return the latest totals per week and country. Totals never decrease, so the maximum is the latest."""
    return totals.groupBy("week_start", "country").agg(
        F.max("n_copies").alias("n_copies"), F.max("n_complete").alias("n_complete")
    )


def weekly_counts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by :func:`weekly_arrivals`."""
    schema = "week_start timestamp, country string, n_copies bigint, n_complete bigint"
    return UpsertTable(
        spark, f"{output}/weekly_arrivals", schema, merge=_get_latest_counts
    )


def weekly_arrivals(articles: DataFrame, output: str) -> DataFrame:
    """Update and return the counts of distinct copies, total and complete, per country and run-to-run week.

    Each copy is assigned to the week of its ``received_at``, however late it arrives.
    """
    spark = articles.sparkSession
    join_keys = ["article_id", "micros"]
    counted_table = AppendTable(
        spark,
        f"{output}/counted_copies",
        "article_id string, micros bigint, country string, complete boolean",
    )
    weekly_table = weekly_counts_table(spark, output)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        copies = materialize(batch_df.distinct())
        # Duplicates share the original's arrival time, so files outside the batch's time range can be skipped.
        in_time_range = F.col("micros").between(
            *copies.agg(F.min("micros"), F.max("micros")).first()
        )
        seen_copies = prefilter_by_keys(
            counted_table.read(before=batch_id).where(in_time_range), copies, join_keys
        )
        new_copies = counted_table.append(
            copies.join(seen_copies, join_keys, "anti"), batch_id
        )
        weekly_table.upsert(
            _accumulate_counts(weekly_table.read(before=batch_id), new_copies), batch_id
        )

    arrivals = articles.select(
        "article_id",
        F.unix_micros("received_at").alias("micros"),
        "country",
        is_complete().alias("complete"),
    )
    process_available(arrivals, update_counts, output, "weekly_arrivals")
    return weekly_table.read()


def fetch_status_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by :func:`reconcile_fetches`."""
    schema = (
        "run_date date, article_id string, listed_at timestamp, fetched_at timestamp"
    )
    return UpsertTable(spark, f"{output}/sightings", schema, merge=first_sightings)


def reconcile_fetches(
    search_responses: DataFrame,
    fetch_responses: DataFrame,
    output: str,
    record_tag: str = RECORD_TAG,
) -> DataFrame:
    """Track when each id was first listed and first fetched in each run, and return the listed ids.

    Records that arrive before their listing are retained, so either stream may lag behind the other.
    """
    table = fetch_status_table(search_responses.sparkSession, output)
    records = good_records(parse_ids(split_responses(fetch_responses, record_tag)))
    process_available(
        sightings(listings(parse_pages(search_responses)), records),
        table.upsert,
        output,
        "sightings",
    )
    return table.read().where(F.col("listed_at").isNotNull())
