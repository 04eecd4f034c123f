"""Connected components of members linked directly or transitively by shared values.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of
iterations is roughly logarithmic in the graph diameter. Each neighbourhood is aggregated and
joined back rather than collected, and the join is salted for high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tarnwell.operators.skew import HotKeys, find_hot_keys, salted_join
from tarnwell.sources.scratch import materialize


def connected_components(
    links: DataFrame, member_column: str, link_column: str
) -> DataFrame:
    """Map each member to ``group_id``, the smallest member of its connected component.

    The smallest member itself is omitted. Rows with a null member or link value are ignored.
    Duplicate links do not affect the result, but only distinct links are spread evenly over tasks.
    """
    pairs = links.select(
        col(link_column).alias("node"), col(member_column).alias("other")
    ).dropna()
    pairs = materialize(pairs, "links")
    # Connect members that share a value to the smallest of them instead of to each other.
    linked = _with_min_neighbour(pairs, pairs, find_hot_keys("node", pairs)).filter(
        "other != smallest"
    )
    edges = materialize(
        linked.selectExpr("other AS node", "smallest AS other").distinct(), "edges"
    )
    # Loop invariant: every edge has node > other.
    while not _is_forest_of_stars(edges):
        hot = find_hot_keys("node", edges, _reverse_edges(edges))
        edges = materialize(_small_star(_large_star(edges, hot), hot), "edges")
    return edges.select(
        col("node").alias(member_column), col("other").alias("group_id")
    )


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(_reverse_edges(edges), edges, hot)
    return neighbours.selectExpr("other AS node", "coalesce(smallest, node) AS other")


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = _with_min_neighbour(edges, edges, hot)
    return neighbours.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _with_min_neighbour(pairs: DataFrame, edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Add a ``smallest`` column to ``pairs`` with each node's minimum ``other`` in ``edges``."""
    return salted_join(
        pairs, edges.groupBy("node").agg(F.min("other").alias("smallest")), hot, "left"
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("other AS node", "node AS other")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
