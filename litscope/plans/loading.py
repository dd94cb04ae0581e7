"""Jobs that load batches of records into the store."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from litscope.operators.copies import CONTENT, latest_copies
from litscope.operators.normalize import filter_complete_records, flatten
from litscope.scale.scratch import materialize
from litscope.scale.sieve import prefilter_by_keys
from litscope.schemas import TABLE_NAMES
from litscope.sources.fetch_xml import (
    RECORD_TAG,
    bad_records,
    good_records,
    parse_records,
)
from litscope.sources.landing import landed_runs, read_landing
from litscope.sources.store import Store, belongs_to_run

log = logging.getLogger(__name__)


def load_records(
    store: Store,
    records: DataFrame,
    run_dates: Collection[date],
    **extra_tables: DataFrame
) -> None:
    """Overwrite the loads for ``run_dates`` with the complete records, storing each under its ``run_date``.

    All three tables and any ``extra_tables`` are committed atomically. ``records`` is scanned separately for each
    table, so materialize an expensive input first.
    """
    store.create()
    if not run_dates:
        return
    observation = Observation()
    observed = records.observe(
        observation,
        *(F.count_if(F.col("run_date") == run).alias(str(run)) for run in run_dates)
    )
    tables = flatten(filter_complete_records(records))._replace(
        pub_info=flatten(filter_complete_records(observed)).pub_info
    )
    store.replace_loads(tables._asdict() | extra_tables, run_dates)
    n_loaded = store.publications_per_run()
    n_input = observation.get
    for run in sorted(run_dates):
        log.info(
            "Load %s: %d records kept, %d dropped as incomplete",
            run,
            n_loaded[run],
            n_input[str(run)] - n_loaded[run],
        )


def ingest_articles(store: Store, articles: DataFrame, run_date: date) -> None:
    """Store the complete records as one load, without deduplicating. A retry overwrites the load."""
    load_records(store, articles.withColumn("run_date", F.lit(run_date)), [run_date])


def load_parsed_records(
    store: Store, parsed: DataFrame, run_dates: Collection[date]
) -> None:
    """Overwrite the given loads with the valid records, quarantine the rest, and track which responses were loaded."""
    responses = parsed.select("source", "run_date").distinct()
    load_records(
        store,
        good_records(parsed),
        run_dates,
        bad_records=bad_records(parsed),
        loaded_responses=responses,
    )


def load_fetched_xml(
    store: Store,
    landing_dir: str,
    run_dates: Collection[date] | None = None,
    record_tag: str = RECORD_TAG,
) -> None:
    """Load the XML files under ``<landing_dir>/run_date=<date>/``, one load per run. Defaults to all runs."""
    run_dates = landed_runs(store.spark, landing_dir, run_dates)
    records = read_landing(store.spark, landing_dir, run_dates, record_tag)
    load_parsed_records(store, materialize(parse_records(records)), run_dates)


def _fingerprint(df: DataFrame) -> Row:
    """Return the row count and a checksum that is independent of row order and file layout."""
    columns = sorted(df.columns)
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first()


def resume_load(
    store: Store,
    articles: DataFrame,
    run_date: date,
    tables: Sequence[str] = TABLE_NAMES,
) -> list[str]:
    """Resume a possibly interrupted load, and return the names of the tables written.

    No state from the previous attempt is needed. A table is skipped only if its data for this
    run date matches the batch's fingerprint, so stale and partially written loads are overwritten too.
    """
    store.create()
    batch = flatten(
        filter_complete_records(articles).withColumn("run_date", F.lit(run_date))
    )._asdict()
    stored = (
        store.read([run_date], with_parts=True)
        .where(belongs_to_run(run_date))
        ._asdict()
    )
    stale_tables = [
        name
        for name in tables
        if _fingerprint(stored[name].drop("part")) != _fingerprint(batch[name])
    ]
    if stale_tables:
        store.replace_loads({name: batch[name] for name in stale_tables}, [run_date])
    log.info(
        "Load %s: wrote %s",
        run_date,
        ", ".join(stale_tables) or "nothing, it was finished",
    )
    return stale_tables


def get_new_records(articles: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest complete record for each article whose ``article_id`` is not in ``existing``."""
    candidates = latest_copies(
        filter_complete_records(articles).select("article_id", "received_at", *CONTENT)
    )
    # Use a left outer join: the optimizer may push an anti join below the step that deduplicates hot keys.
    existing_ids = (
        prefilter_by_keys(existing, articles, ["article_id"])
        .select("article_id", F.lit(True).alias("known"))
        .distinct()
    )
    return (
        candidates.join(existing_ids, "article_id", "left")
        .where(F.col("known").isNull())
        .drop("known")
    )


def append_new_only(store: Store, articles: DataFrame, run_date: date) -> None:
    """Load only articles that are not in any other load. This run is excluded from the check, so retries are safe."""
    store.create()
    other_loads = store.snapshot().rows("pub_info").where(~belongs_to_run(run_date))
    ingest_articles(
        store, materialize(get_new_records(articles, other_loads)), run_date
    )
