"""Connected components of a graph given as a table of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from cohortmill.operators.joins import (
    LookupSpec,
    lookup,
    lookup_all,
    with_group_aggregates,
)
from cohortmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column edge table.

    A component's ID is one of its nodes, not necessarily the lowest. The algorithm is local
    contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018): nodes that elect the same leader within two hops are merged. The graph
    shrinks by a constant factor per iteration, so a chain of n nodes takes O(log n) iterations.
    Converged components drop out, and no iteration collects a node's adjacency list.
    """
    remaining_edges = materialize(edges.toDF("node", "other"))
    leader_mappings = [_elect_leaders(remaining_edges, 0)]
    while not (
        remaining_edges := _contract_edges(remaining_edges, leader_mappings[-1])
    ).isEmpty():
        leader_mappings.append(_elect_leaders(remaining_edges, len(leader_mappings)))

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = lookup(leaders, components.toDF("leader", "component"), ["leader"])
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def with_component_totals(
    nodes: DataFrame, key: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to each node. An isolated node forms its own component."""
    labelled = nodes.join(
        connected_components(edges).toDF(key, "_component"), key, "left"
    )
    materialized = materialize(
        labelled.withColumn("_component", coalesce("_component", key))
    )
    return with_group_aggregates(materialized, ["_component"], *aggregates).drop(
        "_component"
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash within two hops."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    node, neighbour = (
        struct(xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("id"))
        for endpoint in edges.columns
    )
    one_hop = (
        symmetric_edges.groupBy("node")
        .agg(F.min(least(node, neighbour)))
        .toDF("other", "nearby")
    )
    two_hops = (
        lookup(symmetric_edges, one_hop, ["other"])
        .groupBy("node")
        .agg(F.min("nearby")["id"].alias("leader"))
    )
    return materialize(two_hops)


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    endpoints = lookup_all(
        edges,
        LookupSpec(leaders.toDF("node", "a"), ["node"]),
        LookupSpec(leaders.toDF("other", "b"), ["other"]),
    )
    contracted = endpoints.filter("a != b").select(
        least("a", "b").alias("node"), greatest("a", "b").alias("other")
    )
    return materialize(contracted.distinct())
