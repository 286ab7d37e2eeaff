"""Distributed connected components, computed without collecting the graph to the driver.

Alternating large-star and small-star steps (Kiveris et al., 2014) rewire the edges, without adding
any, until every component is a star rooted at its smallest node. Long chains converge in a
logarithmic number of steps, and a node's neighbors are only aggregated, never collected into a list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from buyerlens.sources.workspace import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to ``root``, its component's smallest node."""
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = stage(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``key``, for joining back to ``df`` even under heavy key skew.

    The result is staged because Spark splits a skewed join partition only if it shuffles both sides
    for that join, which it would not do for a side that was just aggregated by the join key.
    """
    return stage(df.groupBy(key).agg(*aggregates))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = _symmetrize_edges(edges)
    min_neighbors = aggregate_by_key(
        neighbors, "node", least(F.min("other"), "node").alias("root")
    )
    larger_neighbors = neighbors.where(col("other") > col("node"))
    return larger_neighbors.join(min_neighbors, "node").select(
        col("other").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    min_neighbors = aggregate_by_key(edges, "node", F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbors, "node")
        .select(source_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbor has degree 1."""
    has_smaller_neighbor = bool_or(col("other") < col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller_neighbor & (count("*") > 1)).alias("inner"))
    )
    return nodes.where("inner").count() == 0
