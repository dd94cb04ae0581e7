"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every column expression slows down iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state for author and keyword counts outgrows the heap; RocksDB keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to the cluster configuration.

    These settings don't affect results, so the library also works with any other session.
    """
    return (
        SparkSession.builder.appName("litscope")
        .config(map=SETTINGS | dict(overrides or {}))
        .getOrCreate()
    )
