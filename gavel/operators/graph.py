"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gavel.operators.skew import join_summary
from gavel.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Root nodes are omitted. A chain of n nodes takes O(log n) iterations. To limit skew, high-degree nodes are only
    ever aggregated and joined to their summary.
    """
    non_loop_edges = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    max_nodes = 2 * edges.count()
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges, max_nodes))
        edges = materialize(_small_star(edges, max_nodes))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _with_min_neighbour(neighbours: DataFrame, max_nodes: int) -> DataFrame:
    """Add ``lowest``, the minimum id among each node and its neighbours."""
    node_stats = neighbours.groupBy("node").agg(
        expr("least(node, min(neighbour)) AS lowest"), expr("count(*) AS degree")
    )
    return join_summary(neighbours, node_stats, ["node"], "degree", n_keys=max_nodes)


def _large_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood, including the node itself."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), max_nodes).filter(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr("neighbour AS node", "lowest AS root")


def _small_star(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    smaller_neighbours = _with_min_neighbour(
        edges.withColumnRenamed("root", "neighbour"), max_nodes
    )
    return smaller_neighbours.selectExpr(
        "if(neighbour = lowest, node, neighbour) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    node_flags = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND min(neighbour) < node AS is_inner"))
    )
    return node_flags.filter("is_inner").isEmpty()
