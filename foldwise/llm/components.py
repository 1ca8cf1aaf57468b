"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldwise.llm.joins import lookup_join
from foldwise.llm.scratch import write_scratch_table
from foldwise.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, return each ``node`` with the smallest node of its component as ``root``.

    Root nodes are omitted. A node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = edge_list.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates, so the estimate's digit count would
    # quadruple every iteration until the driver ran out of memory. Writing a table resets it to the actual size.
    while not _is_star_forest(edges := write_scratch_table(edges.distinct(), "edges")):
        edges = _small_star(materialize(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS degree"), expr("min(other) AS least"))
    )
    return not node_stats.filter("degree > 1 AND least < node").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        expr("min(root) AS least")
    )
    return lookup_join(edges, min_neighbours, ["root"], "left", salt="node").selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = lookup_join(
        edges,
        edges.groupBy("node").agg(expr("min(root) AS least")),
        ["node"],
        salt="root",
    )
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
