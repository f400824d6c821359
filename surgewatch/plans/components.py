"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size, not with its diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) rows for undirected `edges` (node, other), where root is the component's minimum node.

    Root nodes have no row of their own.
    """
    edges = checkpoint(
        edges.filter("node <> other")
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("target")
    )
    return Lookup(min_neighbours, ["node"]).join_to(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum node of its neighbourhood."""
    edges_with_min = _with_min_neighbour(_symmetrise_edges(edges))
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "target AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = _with_min_neighbour(edges)
    return edges_with_min.selectExpr(
        "if(other = target, node, other) AS node", "target AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    degree_checks = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND min(other) < node AS loose"))
    )
    return degree_checks.filter("loose").isEmpty()
