"""Intermediate tables materialized to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from litscope.files import resolve_hadoop_path

_temporary_folders: list[str] = []
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created once and removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="litscope-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{_get_local_temp_dir().name}"


def get_application_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``."""
    return f"{get_checkpoint_dir(spark)}/litscope-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under this application's directory."""
    parent_dir = (
        _temporary_folders[-1] if _temporary_folders else get_application_dir(spark)
    )
    return f"{parent_dir}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the rows to a scratch Parquet table and read it back, so they are computed only once.

    This truncates the lineage, enables column pruning for each downstream read, and gives the optimizer
    an actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, compression=compression)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def drop_materialized(*tables: DataFrame | None) -> None:
    """Delete the directories of tables created by :func:`materialize`. Other arguments are ignored."""
    for table in tables:
        if table in _materialized_paths:
            file_system, hadoop_path = resolve_hadoop_path(
                table.sparkSession, _materialized_paths.pop(table)
            )
            file_system.delete(hadoop_path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory that is deleted on exit.

    Results must be saved inside the block. Tables materialized outside such a block are not cleaned up.
    """
    path = new_scratch_path(spark, "job")
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    _temporary_folders.append(path)
    try:
        yield
    finally:
        _temporary_folders.remove(path)
        file_system.delete(hadoop_path, True)
