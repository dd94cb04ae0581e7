"""Deduplication and change tracking for the received copies of an article."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.text import digest
from litscope.scale.joins import lookup_join
from litscope.scale.ranking import with_neighbour
from litscope.scale.scratch import materialize
from litscope.scale.sieve import prefilter_by_keys

# The columns that make up a record's content.
CONTENT = [
    "title",
    "abstract_sections",
    "country",
    "issue_date",
    "authors",
    "keyword_lists",
]


def _pick_copy_per_article(
    articles: DataFrame, agg_func: Callable[[str, str], Column]
) -> DataFrame:
    columns = [column for column in articles.columns if column != "article_id"]
    return articles.groupBy("article_id").agg(
        *(agg_func(column, "received_at").alias(column) for column in columns)
    )


def latest_copies(articles: DataFrame) -> DataFrame:
    """Deduplicate articles, keeping the latest copy. Each task deduplicates locally before the shuffle."""
    return _pick_copy_per_article(articles, F.max_by)


def get_earliest_copies(articles: DataFrame) -> DataFrame:
    """Deduplicate articles, keeping the earliest copy."""
    return _pick_copy_per_article(articles, F.min_by)


def filter_latest_copies(
    articles: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Return ``article_id`` and the given columns for articles whose latest copy satisfies ``condition``.

    The predicate is pushed down to the scan and the columns are projected before any shuffle. For all
    other copies, only the id and arrival time are read, to drop superseded matches. Those rows are
    prefiltered by the matching ids in the scan stage.
    """
    matches = materialize(
        latest_copies(
            articles.where(condition).select("article_id", "received_at", *columns)
        )
    )
    candidate_copies = prefilter_by_keys(
        articles.select("article_id", "received_at"), matches, ["article_id"]
    )
    latest_timestamps = candidate_copies.groupBy("article_id").agg(
        F.max("received_at").alias("newest")
    )
    # An equality predicate would become a second join key and force another shuffle on both sides.
    is_latest = F.col("received_at") >= F.col("newest")
    return (
        matches.join(latest_timestamps, "article_id")
        .where(is_latest)
        .drop("received_at", "newest")
    )


def fetch_by_ids(articles: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest record for each distinct pair of ``request_id`` and known ``article_id``.

    The catalogue is prefiltered in the scan stage, so few unrequested records are shuffled.
    """
    request_keys = materialize(
        requests.select("request_id", "article_id").dropna().distinct()
    )
    copies = prefilter_by_keys(
        articles.select("article_id", "received_at", *CONTENT),
        request_keys,
        ["article_id"],
    )
    return lookup_join(request_keys, latest_copies(copies), ["article_id"]).select(
        "request_id", "article_id", *CONTENT
    )


def revision_history(articles: DataFrame) -> DataFrame:
    """Return one row per article version, with its validity period and changed columns.

    A copy starts a new version if its content differs from the previous copy. Only content hashes
    are shuffled, not the content itself.
    """
    content_hashes = F.struct(
        *(digest(column).alias(column) for column in CONTENT)
    ).alias("content")
    copies = materialize(
        articles.select("article_id", "received_at", content_hashes).distinct()
    )
    changed_columns = (
        F.when(F.col("content")[column] != F.col("neighbour")[column], column)
        for column in CONTENT
    )
    versions = materialize(
        with_neighbour(copies, "article_id", "received_at", "content", offset=-1)
        .withColumn("changed", F.concat_ws(",", *changed_columns))
        .where((F.col("position") == 1) | (F.col("changed") != ""))
        .select("article_id", F.col("received_at").alias("valid_from"), "changed")
    )
    return with_neighbour(
        versions, "article_id", "valid_from", "valid_from", offset=1
    ).select(
        "article_id",
        F.col("position").cast("int").alias("version"),
        "valid_from",
        F.col("neighbour").alias("valid_to"),
        "changed",
    )
