"""Readers for input tables at ``<base_dir>/<name>.parquet``, each a single file or a directory.

For the three history tables, ``base_dir`` may also point to a store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from litscope.files import is_directory
from litscope.schemas import SCHEMAS, TABLE_NAMES, Tables
from litscope.sources.store import Store

# Cap the input per micro-batch so that a backlog is processed in resumable steps.
MAX_BYTES_PER_BATCH = 256 * 2**30


def _columns(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[name]).names


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with exactly its declared columns, regardless of its partition layout."""
    if name in TABLE_NAMES and (store := Store(spark, base_dir)).exists():
        return store.table(name)
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(f"{base_dir}/{name}.parquet")
        .select(*_columns(name))
    )


def read_history(spark: SparkSession, base_dir: str) -> Tables:
    """Read the three history tables from a store or an export directory."""
    store = Store(spark, base_dir)
    return (
        store.read()
        if store.exists()
        else Tables(*(read_table(spark, base_dir, name) for name in TABLE_NAMES))
    )


def read_old_store(spark: SparkSession, base_dir: str) -> Tables:
    """Read the three legacy database tables, which use the title as their join key."""
    return Tables(
        *(
            read_table(spark, base_dir, name)
            for name in ("old_pub_info", "old_authors", "old_keywords")
        )
    )


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    """Return a reader for all unprocessed files. By default Spark would skip those a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including files that arrive later."""
    if name in TABLE_NAMES and Store(spark, base_dir).exists():
        raise ValueError(
            f"{base_dir} is a store, whose rows can be replaced. Follow its snapshots, not its files."
        )
    reader = file_stream_reader(spark, max_bytes_per_batch).schema(SCHEMAS[name])
    path = f"{base_dir}/{name}.parquet"
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = path if is_directory(spark, path) else f"{base_dir}/{{{name}.parquet}}"
    return reader.parquet(pattern).select(*_columns(name))
