"""Graph operators with a logarithmic number of iterations, each materialized to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.operators.joins import lookup_join
from visitflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list. A component's ID is its smallest node.

    Self-loops are ignored. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component is
    a star around its smallest node. Neighbours are only aggregated to their minimum, so the edges
    of a high-degree node are never collected in one task.
    """
    node_cols = edges.columns
    oriented_edges = materialize(
        edges.select(
            F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _get_min_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return nodes.filter(F.col("is_leaf") & (F.col("links") > 1)).isEmpty()


def find_ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the transitive closure of the parent relation as (member, ancestor, steps).

    ``steps`` is the shortest path length, and each node is its own ancestor at 0 steps. A parent
    missing from ``nodes`` ends the path, and cycles are allowed. Each iteration doubles the depth
    covered by extending from each member's farthest known ancestor.
    """
    self_paths = nodes.select(
        F.col(node_col).alias("member"),
        F.col(node_col).alias("ancestor"),
        F.lit(0).alias("steps"),
    )
    parent_edges = nodes.filter(F.col(parent_col) != F.col(node_col)).select(
        F.col(node_col).alias("member"),
        F.col(parent_col).alias("ancestor"),
        F.lit(1).alias("steps"),
    )
    valid_edges = lookup_join(
        parent_edges, self_paths.select("ancestor"), ["ancestor"], "left_semi"
    )
    paths = materialize(self_paths.unionByName(valid_edges))
    depth = 1
    while not (frontier := paths.filter(F.col("steps") == depth)).isEmpty():
        extended_paths = (
            frontier.select("member", F.col("ancestor").alias("via"))
            .join(paths.withColumnRenamed("member", "via"), "via")
            .select("member", "ancestor", (F.col("steps") + depth).alias("steps"))
        )
        grouped_paths = paths.unionByName(extended_paths).groupBy("member", "ancestor")
        paths = materialize(grouped_paths.agg(F.min("steps").alias("steps")))
        depth = depth * 2
    return paths
