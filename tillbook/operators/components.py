"""Connected components by alternating large-star and small-star passes.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and a chain of n nodes converges in about log n passes.
"""

from pyspark.sql import DataFrame

from tillbook.operators.relational import aggregate, join_summary
from tillbook.session import materialize


def link_by_shared_values(node_values: DataFrame) -> DataFrame:
    """Build edges that connect nodes sharing a value, given ``(node, value)`` rows.

    Each node is linked only to the smallest node with that value, so n nodes produce n - 1 edges.
    """
    shared_values = aggregate(
        node_values, ["value"], root="min(node)", last="max(node)"
    ).filter("root < last")
    return (
        join_summary(node_values, shared_values, ["value"])
        .filter("node != root")
        .select("node", "root")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given ``(node, root)`` edges with ``root < node``.

    The smallest node of each component has no row of its own.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = aggregate(edges, ["node AS root"], least_root="min(root)")
    return join_summary(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(least_root, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_roots = aggregate(edges, ["node"], least_root="min(root)")
    joined_df = join_summary(edges, min_roots, ["node"])
    return joined_df.selectExpr(
        "IF(root = least_root, node, root) AS node", "least_root AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = aggregate(
        endpoints, ["node"], degree="count(*)", has_root="bool_or(has_root)"
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()
