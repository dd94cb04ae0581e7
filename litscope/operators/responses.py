"""Validate responses from the literature service and reconcile listed ids with fetched records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.scale.ranking import with_position
from litscope.sources.fetch_xml import BOOK_TAG, RECORD_TAG, opening_tag_pattern


def response_status(
    responses: DataFrame,
    parsed: DataFrame,
    record_tag: str = RECORD_TAG,
    book_tag: str = BOOK_TAG,
) -> DataFrame:
    """Classify each fetch response as empty, error, truncated, damaged or ok, and count its records."""
    body = F.coalesce("body", F.lit(""))
    failure = (
        F.when(body == "", "empty")
        .when(body.contains("<ERROR>"), "error")
        .when(~body.contains(f"</{record_tag}Set>"), "truncated")
    )
    envelopes = responses.select(
        "response_id",
        "run_date",
        failure.alias("failure"),
        F.regexp_count(body, F.lit(opening_tag_pattern(book_tag)))
        .cast("long")
        .alias("book_records"),
    )
    record_counts = parsed.groupBy("response_id").agg(
        F.count_if(F.col("problem").isNull()).alias("good_records"),
        F.count("problem").alias("bad_records"),
    )
    status = F.coalesce(
        "failure", F.when(F.col("bad_records") > 0, "damaged").otherwise("ok")
    )
    return (
        envelopes.join(record_counts, "response_id", "left")
        .fillna(0, ["good_records", "bad_records"])
        .select(
            "response_id",
            "run_date",
            status.alias("status"),
            "good_records",
            "bad_records",
            "book_records",
        )
    )


def listed_ids(listings: DataFrame) -> DataFrame:
    """Return each run's distinct ids, with their listing count and earliest listing time."""
    return listings.groupBy("run_date", "article_id").agg(
        F.count("*").alias("times_listed"),
        F.min("received_at").alias("first_listed_at"),
    )


def sightings(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Union listed ids and fetched records. Each row has either ``listed_at`` or ``fetched_at``.

    Grouping the result matches the two sides without a join, which would fan out on duplicate keys.
    """
    listed = listings.select(
        "run_date", "article_id", F.col("received_at").alias("listed_at")
    )
    fetched = records.select(
        "run_date", "article_id", F.col("received_at").alias("fetched_at")
    )
    return listed.unionByName(fetched, allowMissingColumns=True)


def first_sightings(seen: DataFrame) -> DataFrame:
    """Return the earliest listing and fetch times per run and id."""
    return seen.groupBy("run_date", "article_id").agg(
        F.min("listed_at").alias("listed_at"), F.min("fetched_at").alias("fetched_at")
    )


def reconcile_fetch_counts(
    listings: DataFrame, records: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count requested ids, fetched records, missing ids and unrequested ids per ``run_date`` in ``runs``."""
    counts_by_id = (
        sightings(listings, records)
        .unionByName(runs.select("run_date"), allowMissingColumns=True)
        .groupBy("run_date", "article_id")
        .agg(
            F.count("listed_at").alias("listings"),
            F.count("fetched_at").alias("records"),
        )
    )
    is_listed = F.col("listings") > 0
    is_fetched = F.col("records") > 0
    return counts_by_id.groupBy("run_date").agg(
        F.sum("listings").alias("requested"),
        F.sum("records").alias("fetched"),
        F.count_if(is_listed & ~is_fetched).alias("missing"),
        F.count_if(is_fetched & ~is_listed).alias("unrequested"),
    )


def run_counts(pages: DataFrame, records: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute only ``requested`` and ``fetched`` from :func:`reconcile_fetch_counts`, without shuffling ids."""
    return (
        pages.select("run_date", F.array_size("ids").alias("requested"))
        .unionByName(
            records.select("run_date", F.lit(1).alias("fetched")),
            allowMissingColumns=True,
        )
        .unionByName(runs.select("run_date"), allowMissingColumns=True)
        .fillna(0)
        .groupBy("run_date")
        .agg(F.sum("requested").alias("requested"), F.sum("fetched").alias("fetched"))
    )


def build_refetch_requests(
    listings: DataFrame, records: DataFrame, page_size: int = 200
) -> DataFrame:
    """Batch listed ids that have no valid record in any run into requests of up to ``page_size``.

    The oldest ids come first. ``run_date`` is the first run that listed the id.
    """
    missing_ids = (
        sightings(listings, records)
        .groupBy("article_id")
        .agg(
            F.min("run_date").alias("run_date"), F.count("fetched_at").alias("records")
        )
        .where(F.col("records") == 0)
    )
    return with_position(missing_ids, ["run_date", "article_id"]).select(
        F.ceil(F.col("position") / page_size).alias("request_id"),
        "article_id",
        "run_date",
    )
