"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.operators.relational import aggregate, join_skewed
from seatledger.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``node``, ``peer``) with its ``root``, the minimum node in its component.

    Neighbourhoods are only aggregated to their minimum and joined back, so no task collects all edges of a
    high-degree node. Each iteration is materialized to shared storage; their number is logarithmic in graph size.
    """
    oriented = edge_list.filter("node <> peer").selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    edges = materialize(oriented.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    roots = edges.selectExpr("peer AS node", "peer").distinct()
    return edges.unionByName(roots).withColumnRenamed("peer", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], "min(peer) AS least_peer")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    joined = join_skewed(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "peer"), "peer"
    )
    return joined.selectExpr("node", "coalesce(least_peer, peer) AS peer")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return join_skewed(edges, _get_min_neighbours(edges), "node", "inner").selectExpr(
        "if(peer = least_peer, node, peer) AS node", "least_peer AS peer"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, peer, false) AS (node, is_upper)"
    )
    return (
        aggregate(
            endpoints, ["node"], "bool_or(is_upper) AND count(*) > 1 AS unsettled"
        )
        .filter("unsettled")
        .count()
        == 0
    )
