"""Staging tables for jobs that shuffle a large share of the corpus at each step."""

from pyspark.sql import DataFrame

from litscope.scale.scratch import materialize

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a compressed table in shared storage, and have Spark clean up its shuffle files.

    Those files are never read again. If left to the garbage collector, they would accumulate on disk across all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)
