"""Streaming jobs that update published counts incrementally, without rescanning the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.operators.normalize import filter_complete_records, pub_info_rows
from litscope.operators.reports import (
    TOP_AUTHORS,
    TOP_KEYWORDS,
    count_by,
    unpivot_labels,
    top_labels,
)
from litscope.sources.publish import Publication, publish_report, read_published
from litscope.sources.snapshots import Snapshot
from litscope.sources.store import Store
from litscope.streaming.increments import UpsertTable, process_available

BOARD_SIZES = {"author": TOP_AUTHORS, "keyword": TOP_KEYWORDS}


def running_report(articles: DataFrame, output: str) -> DataFrame:
    """Maintain counts of complete records by country and month in ``<output>/running_report``.

    The streaming state holds one count per country and period. Returns the latest published report.
    """
    name = "running_report"
    publications = pub_info_rows(filter_complete_records(articles))
    labels = unpivot_labels(
        publications, "report", {"country": "country", "month": "pub_period"}
    )

    def republish(counts: DataFrame, batch_id: int) -> None:
        publish_report(counts, output, name)

    process_available(
        count_by(labels, "report", "label"), republish, output, name, "complete"
    )
    return read_published(
        articles.sparkSession, output, name, "report string, label string, n bigint"
    )


def _count_labels(pub_authors: DataFrame, pub_keywords: DataFrame) -> DataFrame:
    labels = unpivot_labels(pub_authors, "board", {"author": "author"}).unionByName(
        unpivot_labels(pub_keywords, "board", {"keyword": "keyword"})
    )
    return count_by(labels, "board", "label")


def _build_leaderboards(totals: DataFrame) -> DataFrame:
    return top_labels(totals, "board", BOARD_SIZES).select(
        "board", "position", "label", "n"
    )


def _get_current_leaders(totals: DataFrame) -> DataFrame:
    """Return the top labels across several versions of the totals, taking each label's maximum as its latest."""
    return _build_leaderboards(
        totals.groupBy("board", "label").agg(F.max("n").alias("n"))
    ).drop("position")


def leaderboards(
    pub_authors: DataFrame, pub_keywords: DataFrame, output: str
) -> DataFrame:
    """Maintain the top authors and keywords in ``<output>/leaderboards`` and return the latest published report.

    The state store holds every label's total, and each micro-batch emits only the totals it changed. Totals
    never decrease, so the new leaders are among the changed labels and the previous leaders. The input tables
    must be append-only. For a store, whose rows can be replaced, use :func:`update_leaderboards`.
    """
    spark = pub_authors.sparkSession
    name = "leaderboards"
    leaders = UpsertTable(
        spark,
        f"{output}/leaders",
        "board string, label string, n bigint",
        merge=_get_current_leaders,
    )

    def republish(updated_totals: DataFrame, batch_id: int) -> None:
        leaders.upsert(updated_totals, batch_id)
        publish_report(_build_leaderboards(leaders.read()), output, name)

    process_available(
        _count_labels(pub_authors, pub_keywords), republish, output, name, "update"
    )
    return read_published(
        spark, output, name, "board string, position int, label string, n bigint"
    )


def update_leaderboards(store: Store, output: str) -> DataFrame:
    """Incrementally refresh ``<output>/leaderboards`` from a store and return the leaderboards.

    Label totals are persisted with the store version they reflect. Only writes that changed since that version
    are read: their previous counts are subtracted and their current counts added. A retried load is therefore
    counted once, and merged or withdrawn rows drop out of the totals.
    """

    def compute_totals(snapshot: Snapshot) -> DataFrame:
        return _count_labels(
            snapshot.rows("pub_authors"), snapshot.rows("pub_keywords")
        )

    state = Publication(store.spark, f"{output}/label_totals")
    latest = store.snapshot()
    if state.manifests.latest_version():
        previous = store.snapshot(state.manifests.read()["store_version"])
        decrements = compute_totals(previous.changed_from(latest)).withColumn(
            "n", -F.col("n")
        )
        combined_df = (
            state.read()
            .unionByName(decrements)
            .unionByName(compute_totals(latest.changed_from(previous)))
        )
        totals = (
            combined_df.groupBy("board", "label")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") > 0)
        )
    else:
        totals = compute_totals(latest)
    return publish_report(
        _build_leaderboards(state.replace(totals, store_version=latest.version)),
        output,
        "leaderboards",
    )
