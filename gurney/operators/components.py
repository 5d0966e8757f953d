"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is logarithmic in path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from gurney.operators.joins import join_lookup
from gurney.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for a two-column edge list.

    The root is the smallest node in the component. Roots have no row of their own.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("other")
    )
    edges = materialize(edges.where(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    has_parent = bool_or(col("other") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_parent & (count("*") > 1)).alias("open"))
    )
    return nodes.where("open").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
    joined = join_lookup(edges, min_neighbours, "other", "left")
    return joined.select("node", coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    src = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        join_lookup(edges, min_neighbours, "node")
        .select(src, "least")
        .toDF("node", "other")
        .distinct()
    )
