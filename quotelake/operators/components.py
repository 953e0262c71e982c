"""Connected components by alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
shortens paths geometrically and needs only each node's minimum neighbour, so adjacency lists are
never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from quotelake.operators.joins import join_skewed
from quotelake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the graph with edges ``(a, b)``.

    The root is the smallest node in its component.
    """
    current_edges = materialize(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges)))
        )
    return current_edges.withColumnRenamed("other", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = _symmetrise_edges(edges)
    min_neighbours = neighbours.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    larger_neighbours = edges.select(
        col("other").alias("node"), col("node").alias("greater")
    )
    return join_skewed(larger_neighbours, min_neighbours, ["node"]).select(
        col("greater").alias("node"), col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        join_skewed(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("other").alias("least"))
        .filter((col("links") > 1) & (col("least") < col("node")))
        .isEmpty()
    )
