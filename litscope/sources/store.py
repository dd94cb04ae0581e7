"""The store: publication, author and keyword history with atomic commits across all tables.

A load is all rows for one run date and consists of named parts. A batch job writes a run as a single part, and a
stream adds one per micro-batch. *Extra* parts hold rows that other jobs wrote under that date and are preserved when
the run is reloaded. Every change writes its rows once, to new folders, and then commits one manifest. Readers
therefore never see partial writes, a failed attempt leaves the tables unchanged, and any job can be retried.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litscope.scale.sizing import run_concurrently
from litscope.schemas import STORED_SCHEMAS, TABLE_NAMES, Tables
from litscope.sources.manifests import Manifests
from litscope.sources.snapshots import Snapshot, Write, part_label, parse_part_label

WHOLE_RUN_PART = "whole"
EXTRA_PART_PREFIX = "extra-"

NamedTables = Tables | Mapping[str, DataFrame]


def collect_run_dates(*tables: DataFrame) -> set[date]:
    """Collect the tables' distinct run dates. The result is small: at most one value per calendar day."""
    run_dates = reduce(DataFrame.union, (df.select("run_date") for df in tables))
    return {row.run_date for row in run_dates.distinct().collect()}


def belongs_to_run(run_date: date) -> Column:
    """Return a predicate matching the stored rows that reloading this run would replace."""
    return (F.col("run_date") == run_date) & ~F.col("part").startswith(
        EXTRA_PART_PREFIX
    )


def _as_mapping(tables: NamedTables) -> Mapping[str, DataFrame]:
    return tables._asdict() if isinstance(tables, Tables) else tables


def _with_part(tables: NamedTables, part: str) -> Mapping[str, DataFrame]:
    return {
        name: df.withColumn("part", F.lit(part))
        for name, df in _as_mapping(tables).items()
    }


@dataclass(frozen=True)
class Store:
    """The ``STORED_SCHEMAS`` tables under one path. Supports a single writer at a time."""

    spark: SparkSession
    path: str

    @property
    def manifests(self) -> Manifests:
        """The store's commit log."""
        return Manifests(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether a store exists at the path."""
        return self.manifests.latest_version() > 0

    def create(self) -> None:
        """Create an empty store if none exists."""
        if not self.exists():
            self.manifests.commit(1, {"folders": {}})

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at a manifest version, defaulting to the latest."""
        version = version or self.manifests.latest_version()
        writes = {
            folder: Write(**write)
            for folder, write in self.manifests.read(version)["folders"].items()
        }
        return Snapshot(self.spark, self.path, version, writes)

    def table(self, name: str, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read one table, optionally filtered by run date."""
        return self.snapshot().rows(name, run_dates).drop("part", "folder", "file")

    def read(
        self, run_dates: Collection[date] | None = None, with_parts: bool = False
    ) -> Tables:
        """Read the history tables from a single snapshot, optionally filtered by run date."""
        snapshot = self.snapshot()
        drop_cols = ["folder", "file"] if with_parts else ["folder", "file", "part"]
        return Tables(
            *(snapshot.rows(name, run_dates).drop(*drop_cols) for name in TABLE_NAMES)
        )

    def publications_per_run(self) -> Counter[date]:
        """Count publications per run, excluding extra parts. Reads only the manifest."""
        counts = Counter()
        for write in self.snapshot().writes.values():
            for label, n_rows in write.parts.items():
                run_date, part = parse_part_label(label)
                if write.table == "pub_info" and not part.startswith(EXTRA_PART_PREFIX):
                    counts[run_date] += n_rows
        return counts

    def replace_loads(self, tables: NamedTables, run_dates: Collection[date]) -> None:
        """Overwrite the loads for ``run_dates`` in the given tables, preserving extra parts."""

        def is_stale(run_date: date, part: str) -> bool:
            return run_date in run_dates and not part.startswith(EXTRA_PART_PREFIX)

        self._replace_parts(_with_part(tables, WHOLE_RUN_PART), is_stale)

    def write_part(self, tables: NamedTables, part: str = WHOLE_RUN_PART) -> None:
        """Write the rows as the named part of their loads, replacing all existing parts with that name."""
        self._replace_parts(_with_part(tables, part), lambda _, name: name == part)

    def replace_all(self, tables: NamedTables) -> None:
        """Overwrite the given tables in full. Each row supplies its own ``part``."""
        self._replace_parts(_as_mapping(tables), lambda *_: True)

    def rewrite_files(
        self,
        snapshot: Snapshot,
        files: Collection[str],
        transform: Callable[[Tables], Tables],
    ) -> None:
        """Rewrite the given history files by applying ``transform``, which must preserve the ``part`` column."""
        affected = Tables(
            *(
                snapshot.rows(name).where(F.col("file").isin(sorted(files)))
                for name in TABLE_NAMES
            )
        )
        paths = reduce(
            DataFrame.union,
            (
                df.select("folder", "file", part_label().alias("label"))
                for df in affected
            ),
        )
        stale = defaultdict(set)
        counts = defaultdict(Counter)
        for folder, file in paths.select("folder", "file").distinct().collect():
            stale[folder].add(file)
        for folder, label, n_rows in paths.groupBy("folder", "label").count().collect():
            counts[folder][label] = n_rows
        live = {
            folder: write.without_files(stale[folder], counts[folder])
            for folder, write in snapshot.writes.items()
        }
        self._commit(
            snapshot,
            live,
            _as_mapping(transform(affected.map(lambda df: df.drop("folder", "file")))),
        )

    def _replace_parts(
        self, tables: Mapping[str, DataFrame], is_stale: Callable[[date, str], bool]
    ) -> None:
        self.create()
        snapshot = self.snapshot()
        live = dict(snapshot.writes)
        for folder, write in snapshot.writes.items():
            if write.table in tables:
                live[folder] = write.without_parts(
                    {
                        label
                        for label in write.parts
                        if is_stale(*parse_part_label(label))
                    }
                )
        self._commit(snapshot, live, tables)

    def _commit(
        self,
        base_snapshot: Snapshot,
        live: Mapping[str, Write],
        tables: Mapping[str, DataFrame],
    ) -> None:
        writes = {
            **live,
            **dict(
                run_concurrently(
                    self.spark, lambda name: self._write(name, tables[name]), tables
                )
            ),
        }
        folders = {
            folder: asdict(write) for folder, write in writes.items() if write.parts
        }
        self.manifests.commit(base_snapshot.version + 1, {"folders": folders})

    def _write(self, table: str, df: DataFrame) -> tuple[str, Write]:
        folder = self.manifests.new_folder(table)
        df.select(
            *StructType.fromDDL(STORED_SCHEMAS[table]).names, "part"
        ).write.parquet(f"{self.path}/{folder}")
        written_df = self.spark.read.schema("run_date date, part string").parquet(
            f"{self.path}/{folder}"
        )
        counts = (
            written_df.groupBy("run_date", "part")
            .count()
            .select("run_date", part_label(), "count")
            .collect()
        )
        if any(run_date is None for run_date, _, _ in counts):
            raise ValueError(f"Rows without a run_date can't be stored in {table}.")
        return folder, Write(table, {label: n_rows for _, label, n_rows in counts})
