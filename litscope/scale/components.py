"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration every node picks a representative, the node with the lowest hash among itself and its
neighbours, and the edges are relabelled to match. The graph shrinks by a constant factor regardless of
its topology, so even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.scale.joins import HotKeys, lookup_join
from litscope.scale.scratch import drop_materialized, materialize

# Reusing a seed lets a large cluster keep its representative and merge all its neighbours at once.
# Reseeding periodically ensures that chains keep contracting.
_PASSES_PER_SEED = 3


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("name")
        )

    return edges.groupBy("node").agg(
        F.least(F.min(rank_by_hash("other")), rank_by_hash("node"))["name"].alias(
            "component"
        )
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    # Every edge is stored in both directions, so both endpoint columns have the same hot keys.
    hot_keys = HotKeys.of(edges, ["node"])

    def relabel_and_reverse(df: DataFrame) -> DataFrame:
        relabelled = hot_keys.join(hot_keys.scatter(df), representatives)
        return relabelled.select(
            F.col("other").alias("node"), F.col("component").alias("other")
        )

    return (
        relabel_and_reverse(relabel_and_reverse(edges))
        .where(F.col("node") != F.col("other"))
        .distinct()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by one of the component's nodes.

    ``edge_list`` has two non-null columns of the same type, the endpoints of an undirected edge.
    """
    endpoints = edge_list.toDF("a", "b").where(F.col("a") != F.col("b"))
    directions = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    edges = materialize(endpoints.select(F.inline(F.array(*directions))).distinct())

    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_leaders(edges, seed=len(mappings) // _PASSES_PER_SEED))
        )
        previous = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        drop_materialized(previous)

    labels = mappings.pop()
    for representatives in reversed(mappings):
        members = representatives.withColumnRenamed("component", "leader")
        previous = labels
        labels = materialize(with_component(members, "leader", labels).drop("leader"))
        drop_materialized(previous, representatives)
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An unlabelled node is its own component."""
    labelled = lookup_join(
        df, labels.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))
