"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.skew import KeySkew, salted_lookup_join, measure_skew
from orderflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the undirected edges (``node``, ``neighbour``).

    A component is identified by one of its nodes. Each iteration merges every node into the lowest-rank
    node within two hops. Ranks are hashes, so even a chain of ascending ids shrinks by a constant
    factor per iteration. Converged components drop out, and each iteration is written to shared storage.
    """
    active_edges = materialize(
        _symmetrise_edges(edges.select("node", "neighbour")).distinct(), "links"
    )
    leader_mappings = []
    while (skew := measure_skew(active_edges, ["node"])).rows:
        leaders = materialize(
            _elect_leaders(active_edges, skew, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        active_edges = materialize(
            _contract_edges(active_edges, leaders, skew), "links"
        )
    if not leader_mappings:
        return active_edges.select("node", F.col("node").alias("component"))

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        components = salted_lookup_join(
            leaders, leader_components, ["leader"], "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(forward, backward)))


def _elect_leaders(edges: DataFrame, skew: KeySkew, seed: int) -> DataFrame:
    def hash_rank(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    one_hop_min = edges.groupBy("node").agg(
        F.min(F.least(hash_rank("node"), hash_rank("neighbour"))).alias("best")
    )
    return (
        salted_lookup_join(edges, one_hop_min, ["node"], load=skew)
        .groupBy(F.col("neighbour").alias("node"))
        .agg(F.min("best")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame, skew: KeySkew) -> DataFrame:
    """Replace both endpoints with their leaders. Edges are symmetric, so ``skew`` applies to either endpoint."""
    for _ in range(2):
        edges = salted_lookup_join(edges, leaders, ["node"], load=skew).select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
        )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()
