"""Snapshots of a store at a given manifest version."""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.schemas import STORED_SCHEMAS, empty_dataframe


def part_label() -> Column:
    """Build the label that identifies a stored row's part in the manifest: ``<run date>/<part>``."""
    return F.concat_ws("/", "run_date", "part")


def parse_part_label(label: str) -> tuple[date, str]:
    """Split a part label into its run date and part name."""
    run_date, _, part = label.partition("/")
    return date.fromisoformat(run_date), part


@dataclass(frozen=True)
class Write:
    """A manifest entry that tracks the live rows in an immutable folder of Parquet files."""

    table: str
    parts: Mapping[str, int]
    """Live row counts by part label."""
    replaced_parts: Sequence[str] = field(default_factory=list)
    replaced_files: Sequence[str] = field(default_factory=list)

    def without_parts(self, labels: Collection[str]) -> "Write":
        """Return a copy with the given parts marked as replaced."""
        parts = {label: n for label, n in self.parts.items() if label not in labels}
        return replace(
            self, parts=parts, replaced_parts=[*self.replaced_parts, *sorted(labels)]
        )

    def without_files(
        self, files: Collection[str], row_counts: Counter[str]
    ) -> "Write":
        """Return a copy with ``files`` marked as replaced and their ``row_counts`` (by part label) subtracted."""
        parts = dict(Counter(self.parts) - row_counts)
        return replace(
            self, parts=parts, replaced_files=[*self.replaced_files, *sorted(files)]
        )


@dataclass(frozen=True)
class Snapshot:
    """The live writes at one manifest version, keyed by folder."""

    spark: SparkSession
    path: str
    version: int
    writes: Mapping[str, Write]

    def rows(self, table: str, run_dates: Collection[date] | None = None) -> DataFrame:
        """Read a table with ``part``, ``folder`` and ``file`` columns, pruning folders by ``run_dates``."""
        schema = f"{STORED_SCHEMAS[table]}, part string"
        folder_groups = defaultdict(list)
        for folder, write in self.writes.items():
            matches_runs = run_dates is None or any(
                parse_part_label(label)[0] in run_dates for label in write.parts
            )
            if write.table == table and matches_runs:
                folder_groups[tuple(write.replaced_parts)].append(folder)
        if not folder_groups:
            return empty_dataframe(self.spark, f"{schema}, folder string, file string")
        df = reduce(
            DataFrame.union,
            (
                self._scan(schema, folders, parts)
                for parts, folders in folder_groups.items()
            ),
        )
        return (
            df
            if run_dates is None
            else df.where(F.col("run_date").isin(sorted(run_dates)))
        )

    def changed_from(self, other: "Snapshot") -> "Snapshot":
        """Return a snapshot of only the writes that are missing or different in ``other``."""
        writes = {
            folder: write
            for folder, write in self.writes.items()
            if other.writes.get(folder) != write
        }
        return replace(self, writes=writes)

    def _scan(
        self, schema: str, folders: Sequence[str], replaced_parts: Sequence[str]
    ) -> DataFrame:
        file_name = F.col("_metadata.file_name")
        file_path = F.col("_metadata.file_path")
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
        if replaced_files := [
            name for folder in folders for name in self.writes[folder].replaced_files
        ]:
            df = df.where(~file_name.isin(replaced_files))
        if replaced_parts:
            df = df.where(~part_label().isin(*replaced_parts))
        return df.withColumns(
            {
                "folder": F.split_part(file_path, F.lit("/"), F.lit(-2)),
                "file": file_name,
            }
        )
