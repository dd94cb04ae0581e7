"""Micro-batch stream processing and idempotent sink tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from litscope.files import list_partition_values
from litscope.schemas import empty_dataframe
from litscope.sources.publish import write_table


def process_available(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    base_dir: str,
    name: str,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each pending micro-batch and its id, blocking until all are processed.

    After a restart the last batch may be replayed with the same id, so ``process_batch`` must be idempotent.
    """
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{base_dir}/checkpoints/{name}"
    ).start().awaitTermination()


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table partitioned by batch id, so that a replayed micro-batch overwrites its own output."""

    spark: SparkSession
    path: str
    schema: str

    def _batch_ids(self, before: int | None) -> list[int]:
        batch_ids = sorted(
            int(value)
            for value in list_partition_values(self.spark, self.path, "batch")
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batch ids less than ``before``."""
        paths = [
            f"{self.path}/batch={batch_id}" for batch_id in self._batch_ids(before)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch to its partition and return the rows read back from storage."""
        return write_table(batch_df, self.path, f"batch={batch_id}")


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A keyed merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``merge`` reduces each key to one row, once per batch and again on read. Like ``max``, it must be
    insensitive to row order and duplicates. Every ``fold_every``-th batch compacts all earlier ones,
    so a read opens few partitions; older partitions are unused and may be expired.
    """

    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 32

    def _batch_ids(self, before: int | None) -> list[int]:
        batch_ids = super()._batch_ids(before)
        # The latest partition may be partially written, so never treat it as a completed compaction.
        last_compaction = max(
            (
                batch_id
                for batch_id in batch_ids[:-1]
                if batch_id % self.fold_every == 0
            ),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= last_compaction]

    def read(self, before: int | None = None) -> DataFrame:
        """Return one row per key, optionally limited to batch ids less than ``before``."""
        df = super().read(before)
        return self.merge(df) if len(self._batch_ids(before)) > 1 else df

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch into the table. Idempotent when replayed with the same batch id."""
        if batch_id > 0 and batch_id % self.fold_every == 0:
            batch_df = batch_df.unionByName(super().read(before=batch_id))
        self.append(self.merge(batch_df), batch_id)
