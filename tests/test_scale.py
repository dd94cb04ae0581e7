"""Tests for the correctness and load balancing of the utilities for large and skewed input."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.scale import components
from litscope.scale.joins import (
    HotKeys,
    salted_group_join,
    lookup_join,
    repeated_join,
    with_group_size,
)
from litscope.scale.ranking import top_k, with_neighbour, with_position
from litscope.scale.scratch import (
    drop_materialized,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    temporary_scratch,
)
from litscope.scale.sieve import Sieve
from litscope.scale.sizing import is_broadcastable
from tests.support.rows import get_executed_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 6,000 rows, a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500 + 1)
    return spark.range(6000, numPartitions=8).select(
        key.alias("key"), "id", (F.hash("id") % 50).alias("value")
    )


@pytest.fixture
def many_tasks(configure) -> None:
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_largest_partition_fraction(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_lookup_join_matches_plain_join(spark, skewed, how, first_key):
    lookup_df = spark.range(first_key, 300).select(
        F.col("id").alias("key"), F.explode(F.lit(["a", "b"])).alias("name")
    )
    assert [len(hashes) for hashes in HotKeys.of(skewed, ["key"]).tiers.values()] == [1]
    assert collect_tuples(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_tuples(skewed.join(lookup_df, "key", how))


def test_null_hot_key_matches_no_rows(spark, skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    lookup_df = df.groupBy("key").count()
    assert collect_tuples(
        lookup_join(df, lookup_df, ["key"], "left")
    ) == collect_tuples(df.join(lookup_df, "key", "left"))


@pytest.mark.usefixtures("many_tasks")
def test_duplicate_hot_key_rows_are_distributed_across_tasks(skewed):
    keys_df = skewed.select("key")
    assert (
        get_largest_partition_fraction(
            keys_df.join(keys_df.groupBy("key").count(), "key")
        )
        > 1 / 3
    )
    assert get_largest_partition_fraction(with_group_size(keys_df, "key", "n")) < 1 / 6


def test_broadcastable_lookup_avoids_sort_merge_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    df = materialize(
        spark.range(50_000).select(
            F.lpad(F.col("id").cast("string"), 50, "x").alias("key")
        )
    )
    lookup_df = df.distinct()
    assert is_broadcastable(lookup_df)
    joined_df = (
        lookup_join(df, lookup_df, ["key"], "semi")
        .groupBy("key")
        .count()
        .agg(F.sum("count"))
    )
    assert joined_df.collect()[0][0] == 50_000
    assert "SortMergeJoin" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(("max_bytes", "most_passed"), [(2**20, 25_000), (1, 200_000)])
def test_sieve_has_no_false_negatives_even_when_saturated(
    spark, max_bytes, most_passed
):
    df = spark.range(200_000)
    candidates_df, unmatched_df = Sieve.of(
        df.where("id % 10 = 0"), ["id"], max_bytes
    ).split(df)
    assert unmatched_df.where("id % 10 = 0").isEmpty()
    assert 200_000 - unmatched_df.count() == candidates_df.count() <= most_passed
    assert "Exchange hashpartitioning" not in get_executed_plan(candidates_df)


def test_repeated_join_shuffles_only_lookup_and_releases_cache(spark, skewed):
    lookup_df = spark.range(300).withColumnRenamed("id", "key")
    with repeated_join(skewed, ["key"]) as join:
        assert collect_tuples(join(lookup_df)) == collect_tuples(
            skewed.join(lookup_df, "key")
        )
        plan = get_executed_plan(join(lookup_df))
        assert "InMemoryTableScan" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.usefixtures("many_tasks")
def test_salted_group_join_distributes_large_group_across_tasks(skewed):
    sized_df = materialize(with_group_size(skewed.drop("value"), "key", "size"))
    pairs_df = salted_group_join(
        sized_df, sized_df.withColumnRenamed("id", "other"), "key", "size"
    )
    assert (
        pairs_df.count()
        == pairs_df.distinct().count()
        == sized_df.agg(F.sum("size")).first()[0]
    )
    assert get_largest_partition_fraction(pairs_df) < 1 / 6


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("within", [[], ["key"]])
def test_positions_match_window_row_number(skewed, within):
    order = [F.desc("value"), "id"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    assert collect_tuples(with_position(skewed, order, within)) == collect_tuples(
        expected_df
    )
    for k in (3, 1500):
        assert collect_tuples(top_k(skewed, order, k, within)) == collect_tuples(
            expected_df.where(F.col("position") <= k)
        )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("offset", [-1, 1])
def test_neighbours_match_window_lead_and_lag(skewed, offset):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*", F.row_number().over(window), F.lead("value", offset).over(window)
    )
    assert collect_tuples(
        with_neighbour(skewed, "key", "id", "value", offset)
    ) == collect_tuples(expected_df)


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    iteration_seeds = []
    original_leaders = components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda edges, seed: iteration_seeds.append(seed)
        or original_leaders(edges, seed),
    )
    two_chains_df = spark.range(1000).select("id", F.col("id") + 2)
    component_sizes_df = (
        components.connected_components(two_chains_df)
        .groupBy("component", F.col("node") % 2)
        .count()
    )
    assert collect_tuples(component_sizes_df, "count") == [(501,), (501,)]
    assert component_sizes_df.select("component").distinct().count() == 2
    assert len(iteration_seeds) <= 15


def test_scratch_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)


def test_temporary_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(5))
    with temporary_scratch(spark):
        file = Path(materialize(spark.range(5)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.exists()
    assert outer_df.count() == 5


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_drop_materialized_removes_only_materialized_tables(spark, output):
    spark.range(3).write.parquet(output)
    external_df = spark.read.parquet(output)
    materialized_df = materialize(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()]
    drop_materialized(external_df, None, materialized_df.select("id"))
    assert materialized_df.count() == external_df.count() == 3
    drop_materialized(materialized_df)
    assert files and not any(file.exists() for file in files)
