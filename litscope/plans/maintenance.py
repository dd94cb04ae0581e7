"""Maintenance jobs for stored data: upserts, deletes, compaction and migration."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.functions.dates import utc_date
from litscope.operators.audits import ROW_COUNTS, in_all_tables, count_rows_per_key
from litscope.operators.copies import CONTENT, latest_copies
from litscope.operators.migration import migrated_rows
from litscope.operators.normalize import filter_complete_records, flatten
from litscope.plans.weekly import publish_reports
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import materialize
from litscope.scale.sieve import Sieve, prefilter_by_keys
from litscope.scale.sizing import is_broadcastable, run_concurrently
from litscope.schemas import TABLE_NAMES, Tables
from litscope.sources.snapshots import Snapshot
from litscope.sources.store import (
    EXTRA_PART_PREFIX,
    WHOLE_RUN_PART,
    Store,
    belongs_to_run,
)

log = logging.getLogger(__name__)


def _detect_changes(articles: DataFrame, pub_info: DataFrame) -> DataFrame:
    """Return the records to upsert, each with its ``action`` and its arrival date as ``run_date``."""
    stored = prefilter_by_keys(pub_info, articles, ["article_id"])
    last_loads = stored.groupBy("article_id").agg(F.max("run_date").alias("last_load"))
    arrival_date = utc_date("received_at")
    action = F.when(F.col("last_load").isNull(), "inserted").when(
        arrival_date > F.col("last_load"), "updated"
    )
    return (
        filter_complete_records(latest_copies(articles))
        .join(last_loads, "article_id", "left")
        .select(
            "article_id",
            action.alias("action"),
            arrival_date.alias("run_date"),
            *CONTENT,
        )
        .where(F.col("action").isNotNull())
    )


def _find_files_with_ids(snapshot: Snapshot, ids: DataFrame) -> set[str]:
    article_files = reduce(
        DataFrame.union,
        (snapshot.rows(name).select("article_id", "file") for name in TABLE_NAMES),
    )
    matched = lookup_join(
        prefilter_by_keys(article_files, ids, ["article_id"]),
        ids,
        ["article_id"],
        "semi",
    )
    return {row.file for row in matched.select("file").distinct().collect()}


def _exclude_articles(history: Tables, ids: DataFrame) -> Tables:
    """Anti join each table against ``ids``, shuffling only the rows that might match."""
    if is_broadcastable(ids):
        return history.map(lambda df: df.join(F.broadcast(ids), "article_id", "anti"))
    key_filter = Sieve.of(ids, ["article_id"])

    def exclude_ids(df: DataFrame) -> DataFrame:
        candidates, unmatched = key_filter.split(df)
        return unmatched.unionByName(
            lookup_join(candidates, ids, ["article_id"], "anti")
        )

    return history.map(exclude_ids)


def upsert_revised_articles(store: Store, articles: DataFrame) -> DataFrame:
    """Upsert each article's latest record, if complete, and return the ``action`` for each changed id.

    A record is an insert if its id is not in the store, and an update if it arrived on a later day than
    the id's last load. Its rows replace all existing rows for the id and are stored under its arrival date, in an
    extra part that a run for that date won't overwrite. Only files containing replaced rows are rewritten.
    """
    store.create()
    snapshot = store.snapshot()
    changes = materialize(_detect_changes(articles, snapshot.rows("pub_info")))
    if n_changes := changes.count():
        ids = changes.select("article_id")
        upserts = flatten(changes).map(
            lambda df: df.withColumn("part", F.lit(f"{EXTRA_PART_PREFIX}merged"))
        )
        files = _find_files_with_ids(snapshot, ids)
        log.info("Merging %d articles, rewriting %d files", n_changes, len(files))
        store.rewrite_files(
            snapshot,
            files,
            lambda old: Tables(
                *map(DataFrame.unionByName, _exclude_articles(old, ids), upserts)
            ),
        )
    return changes.select("article_id", "action")


def withdraw_articles(
    store: Store, withdrawn: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Delete all rows whose ``article_id`` is in ``withdrawn``, republish all reports and return the dashboard.

    Ids must match exactly; null, duplicate and unknown ids are ignored. Only files with deleted rows are rewritten.
    """
    snapshot = store.snapshot()
    ids = materialize(withdrawn.select("article_id").dropna().distinct())
    if files := _find_files_with_ids(snapshot, ids):
        log.info("Withdrawing articles from %d files", len(files))
        store.rewrite_files(snapshot, files, lambda old: _exclude_articles(old, ids))
    return publish_reports(store.read(), output, file_format)


def _quarantine_articles(history: Tables, rejected: DataFrame, target: Store) -> None:
    """Write all rows of the rejected articles to a part named by their hash, so only a retry overwrites it."""
    batch_hash = rejected.agg(F.hex(F.bit_xor(F.xxhash64(*rejected.columns)))).first()[
        0
    ]
    if batch_hash is not None:
        orphans = history.map(
            lambda df: lookup_join(
                df, rejected.select("article_id"), ["article_id"], "semi"
            )
        )
        target.write_part(
            {f"stray_{name}": df for name, df in orphans._asdict().items()},
            f"compaction-{batch_hash}",
        )


def compact_history(history: Tables, target: Store) -> DataFrame:
    """Overwrite the target with deduplicated history, keeping each article's latest load present in all three tables.

    ``history`` may come from the target itself, and existing ``part`` values are preserved. Articles with no such load
    are quarantined in the target's ``stray_`` tables, and migrated rows with a null id are left unchanged. Returns
    the post-write row counts and the number of rows removed for each retained article.
    """
    keys = ["article_id", "run_date"]
    n_rows = sum(map(F.col, ROW_COUNTS))
    complete_load_date = F.when(in_all_tables(), F.col("run_date"))
    has_id = F.col("article_id").isNotNull()
    latest_loads = materialize(
        count_rows_per_key(history.where(has_id))
        .groupBy("article_id")
        .agg(
            F.max(complete_load_date).alias("run_date"),
            F.sum(n_rows).alias("rows_before"),
        )
    )
    _quarantine_articles(
        history, materialize(latest_loads.where(F.col("run_date").isNull())), target
    )

    def compact_table(df: DataFrame) -> DataFrame:
        if "part" not in df.columns:
            df = df.withColumn("part", F.lit(WHOLE_RUN_PART))
        latest_rows = lookup_join(df, latest_loads.select(*keys).dropna(), keys, "semi")
        deduplicated = latest_rows.groupBy(*df.drop("part").columns).agg(
            F.min("part").alias("part")
        )
        return deduplicated.unionByName(df.where(~has_id))

    target.replace_all(history.map(compact_table))
    n_removed = (F.col("rows_before") - n_rows).alias("removed_rows")
    return (
        count_rows_per_key(target.read())
        .join(latest_loads, keys)
        .select(*keys, *ROW_COUNTS, n_removed)
    )


def migrate_old_store(
    legacy: Tables, articles: DataFrame, target: Store, run_date: date
) -> Tables:
    """Migrate the legacy database as one load, verify each table's row count, and return the loaded tables."""
    migrated = migrated_rows(legacy, articles).map(
        lambda df: df.withColumn("run_date", F.lit(run_date))
    )
    target.replace_loads(migrated, [run_date])
    stored = (
        target.read([run_date], with_parts=True)
        .where(belongs_to_run(run_date))
        .map(lambda df: df.drop("part"))
    )

    def verify_row_count(name: str) -> None:
        expected = getattr(legacy, name).count()
        n_rows, n_with_id = (
            getattr(stored, name).agg(F.count("*"), F.count("article_id")).first()
        )
        if n_rows != expected:
            raise RuntimeError(
                f"{name} has {n_rows} rows after the migration, but had {expected} before."
            )
        log.info(
            "Migrated %d rows to %s, %d of them without an id",
            n_rows,
            name,
            n_rows - n_with_id,
        )

    run_concurrently(target.spark, verify_row_count, TABLE_NAMES)
    return stored
