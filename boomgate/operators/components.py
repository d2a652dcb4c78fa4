"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge
count never grows, and a path graph converges in a number of iterations logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.operators.skew import with_group_aggregates
from boomgate.storage.scratch import Scratch, materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], {"smallest": F.min("other")}, spread_by="other"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, smallest) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    smaller_neighbours = _with_min_neighbour(edges)
    return smaller_neighbours.selectExpr(
        "IF(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND any(other < node)").alias("inner"))
    )
    return nodes.filter(F.col("inner")).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each connected ``node`` of a two-column edge list with its ``component``, the minimum member ID."""
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    with Scratch(edge_list.sparkSession) as scratch:
        edges = scratch.materialize(
            pairs.selectExpr(
                "greatest(a, b) AS node", "least(a, b) AS other"
            ).distinct()
        )
        while not _is_star_forest(edges):
            edges = scratch.materialize(_small_star(_large_star(edges)))
        roots = edges.selectExpr("other AS node", "other").distinct()
        return materialize(edges.union(roots).toDF("node", "component"))
