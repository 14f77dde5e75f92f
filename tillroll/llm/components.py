"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tillroll.llm.scratch import ScratchDir
from tillroll.operators.relational import skew_join


def find_connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``input_edges`` has two columns of node IDs. The number of iterations grows logarithmically
    with the longest path, and no step collects a node's adjacency list.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("root")
    edges = scratch.store(
        input_edges.select(*endpoints).filter("node != root").distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = skew_join(edges, min_neighbours, "root", how="left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = skew_join(edges, min_neighbours, "node")
    return joined.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root is itself a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, below)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("below").alias("below"), count("*").alias("edges")
    )
    return degrees.filter("below > 0 AND edges > 1").count() == 0
