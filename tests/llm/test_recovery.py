"""Fault tolerance tests. Executor state can be lost at any time, so recomputed tasks must return the same rows."""

from random import Random

import pytest
from pyspark.sql import SparkSession

from litscope.llm import queries
from litscope.llm.support import staging
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.rows import collect_tuples


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [queries.suffix_array_dedup, queries.simhash_near_dedup, queries.sequence_packing],
)
def test_every_step_returns_same_rows_after_executor_loss(
    spark, small_dir, monkeypatch, query
):
    def verify_recomputation(df):
        before = sorted(map(repr, df.collect()))
        simulate_executor_loss(spark)
        assert sorted(map(repr, df.collect())) == before
        return df

    materialize = staging.materialize
    monkeypatch.setattr(
        staging,
        "materialize",
        lambda df, **kwargs: materialize(verify_recomputation(df), **kwargs),
    )
    assert not verify_recomputation(query(spark, small_dir)).isEmpty()


def test_packing_is_independent_of_row_order_within_partition():
    rng = Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *["the same length"] * 50,
                *(generate_text(rng, 100) for _ in range(100)),
            ]
        )
    )
    ordered_result, shuffled_result = (
        collect_tuples(queries.packed_pieces(documents(texts, ids).coalesce(1)))
        for ids, texts in (zip(*rows), zip(*rng.sample(rows, len(rows))))
    )
    assert ordered_result == shuffled_result
