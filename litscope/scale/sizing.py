"""Size estimation, partition sizing and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The number of narrow rows that a task can sort or aggregate in about 100 MB of memory.
ROWS_PER_TASK = 1_000_000

# Prevents a tiny input from being repartitioned across every core of a large cluster.
_LEAST_TASK_BYTES = 4096


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return _get_sql_conf(rows.sparkSession).numShufflePartitions()


def estimate_partitions(rows: DataFrame, n_rows: int | None) -> int:
    """Return a shuffle partition count that keeps the rows per task bounded as ``n_rows`` grows."""
    return max(get_shuffle_partitions(rows), (n_rows or 0) // ROWS_PER_TASK + 1)


@contextmanager
def shuffles_sized_for(rows: DataFrame, n_rows: int | None) -> Iterator[None]:
    """Temporarily size the session's shuffles for ``n_rows``. Repartitioning would forgo map-side aggregation."""
    conf = rows.sparkSession.conf
    key = "spark.sql.shuffle.partitions"
    original_value = conf.get(key)
    conf.set(key, str(estimate_partitions(rows, n_rows)))
    try:
        yield
    finally:
        conf.set(key, original_value)


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a file split in bytes."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_in_bytes(rows)
        <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input no larger than one file split, to parallelize expensive per-row work.

    A larger input is already partitioned by its scan and is not shuffled.
    """
    if rows.isStreaming or (n_bytes := _estimate_size_in_bytes(rows)) > split_bytes(
        rows.sparkSession
    ):
        return rows
    return rows.repartition(
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            1 + n_bytes // _LEAST_TASK_BYTES,
        )
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, and wait for all of them."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
