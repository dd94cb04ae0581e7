"""Streaming ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions.dates import utc_date
from litscope.operators.copies import latest_copies
from litscope.operators.normalize import filter_complete_records, flatten
from litscope.plans.loading import get_new_records
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import materialize
from litscope.schemas import SCHEMAS
from litscope.sources.fetch_xml import bad_records, good_records, parse_records
from litscope.sources.store import EXTRA_PART_PREFIX, Store, collect_run_dates
from litscope.streaming.increments import UpsertTable, process_available


def ingest_xml(store: Store, records: DataFrame, name: str = "xml") -> None:
    """Ingest each record streamed from a landing folder into its run's load, exactly once.

    A micro-batch writes its own part in every load it touches, so a replay overwrites only its own output. Responses
    already loaded by a batch job are skipped. Streams that write to the same store must have distinct names.
    """
    store.create()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        loaded_df = store.table("loaded_responses", collect_run_dates(parsed_df))
        pending_df = lookup_join(parsed_df, loaded_df, ["run_date", "source"], "anti")
        tables = flatten(filter_complete_records(good_records(pending_df)))._asdict()
        store.write_part(
            tables | {"bad_records": bad_records(pending_df)}, f"{name}-{batch_id}"
        )

    process_available(parse_records(records), load_batch, store.path, name)


def append_new_only(
    store: Store,
    articles: DataFrame,
    known_ids: DataFrame | None = None,
    name: str = "new",
) -> None:
    """Store each article once, from the first micro-batch that contains a complete copy.

    Records are deduplicated on ``article_id`` against the store and ``known_ids``, so duplicates are
    dropped however late they arrive. Each batch is written under the arrival date of its latest record
    as an extra part, which a weekly run for that date neither replaces nor treats as its own load.
    """
    store.create()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        part = f"{EXTRA_PART_PREFIX}{name}-{batch_id}"
        seen_ids = (
            store.snapshot()
            .rows("pub_info")
            .where(F.col("part") != part)
            .select("article_id")
        )
        if known_ids is not None:
            seen_ids = seen_ids.unionByName(known_ids.select("article_id"))
        new_df = materialize(get_new_records(batch_df, seen_ids))
        run_date = new_df.agg(utc_date(F.max("received_at"))).first()[0]
        if run_date is not None:
            store.write_part(
                flatten(new_df.withColumn("run_date", F.lit(run_date))), part
            )

    process_available(filter_complete_records(articles), load_batch, store.path, name)


def current_articles(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by :func:`keep_latest_revision`."""
    return UpsertTable(
        spark, f"{output}/current_articles", SCHEMAS["articles"], merge=latest_copies
    )


def keep_latest_revision(articles: DataFrame, output: str) -> DataFrame:
    """Upsert each article's latest full record by ``received_at`` and return the resulting table."""
    table = current_articles(articles.sparkSession, output)
    process_available(articles, table.upsert, output, "current_articles")
    return table.read()
