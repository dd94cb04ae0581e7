"""Plain Parquet tables partitioned by run date, readable by any tool or file stream."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from litscope.files import find_data_file, exists, list_partition_values
from litscope.schemas import QUARANTINE_SCHEMA, empty_dataframe
from litscope.sources.publish import write_table


@dataclass(frozen=True)
class RunTable:
    """A table partitioned by ``run_date``, which must be the last column of its schema."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace_runs(self, df: DataFrame, run_dates: Collection[date]) -> None:
        """Overwrite the partitions for ``run_dates``, emptying any that have no rows in ``df``."""
        existing_runs = set(
            list_partition_values(self.spark, self.path, "run_date")
        ).intersection(map(str, run_dates))
        old_files = {
            run: find_data_file(self.spark, f"{self.path}/run_date={run}")
            for run in existing_runs
        }
        writer = df.select(*StructType.fromDDL(self.schema).names).write.partitionBy(
            "run_date"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").parquet(
            self.path
        )
        # Dynamic overwrite skips partitions with no new rows, so clear any whose old file still exists.
        for run, old_file in old_files.items():
            if old_file and exists(self.spark, old_file):
                write_table(
                    empty_dataframe(self.spark, self.schema).drop("run_date"),
                    self.path,
                    f"run_date={run}",
                )


def quarantine_table(spark: SparkSession, base_dir: str, name: str) -> RunTable:
    """Return the quarantine table for a job without a store: the text, source and problem of malformed input."""
    return RunTable(spark, f"{base_dir}/quarantine/{name}", QUARANTINE_SCHEMA)
