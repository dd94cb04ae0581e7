"""Scratch stores and landing folders that let queries write without modifying their input data."""

from pyspark.sql import SparkSession

from litscope.scale.scratch import new_scratch_path
from litscope.sources.landing import land_responses
from litscope.sources.store import Store
from litscope.sources.tables import read_history, read_table


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty scratch store."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_from_history(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with the history tables in `data_dir`."""
    store = create_empty_store(spark)
    store.write_part(read_history(spark, data_dir))
    return store


def create_landing_folder(
    spark: SparkSession, data_dir: str, table: str = "fetch_responses"
) -> str:
    """Write the raw response bodies from `table` to a new landing folder and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    land_responses(read_table(spark, data_dir, table), landing_dir)
    return landing_dir
