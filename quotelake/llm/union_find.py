"""Find the connected components of an edge list using union-find on DataFrames.

Each iteration attaches every root to its smallest neighbouring root (union), compresses all paths
to length one by pointer jumping (find), and relabels the edges with the new roots. The number of
roots in a component at least halves every two iterations, and no step needs to collect all
neighbours of a node in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from quotelake.llm.workspace import Workspace

# Task and file counts scale with the edge count, which shrinks with each iteration.
_EDGES_PER_TASK = 1_000_000


def union_find(edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Return ``(node, root)`` for each node connected to another node by an edge ``(a, b)``.

    The root is the smallest node in the component, and also has a row of its own.
    """
    forest = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    edges = scratch.table(_normalise_edges(edges))
    max_partitions = 1
    while num_partitions := math.ceil(edges.count() / _EDGES_PER_TASK):
        max_partitions = max(max_partitions, num_partitions)
        parents = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        parents = _compress_paths(
            scratch.table(parents.coalesce(num_partitions)), num_partitions, scratch
        )
        forest = _replace_with_parent(forest, "root", parents).unionByName(parents)
        remaining_edges = _normalise_edges(
            _replace_with_parent(
                _replace_with_parent(edges, "a", parents), "b", parents
            )
        )
        edges = scratch.table(remaining_edges.coalesce(num_partitions))
    roots = forest.select("root").distinct().withColumn("node", col("root"))
    return scratch.table(forest.unionByName(roots).coalesce(max_partitions))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered_edges.filter(col("a") != col("b")).distinct()


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one.

    ``parents`` is materialized, so adaptive query execution can split a partition that is skewed
    by a very large root.
    """
    lookup_df = parents.select(col("node").alias(column), col("root").alias("above"))
    updated_df = df.join(lookup_df, column, "left").withColumn(
        column, coalesce("above", column)
    )
    return updated_df.select(*df.columns)


def _compress_paths(
    parents: DataFrame, num_partitions: int, scratch: Workspace
) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        grandparents = _replace_with_parent(
            parents.withColumn("before", col("root")), "root", parents
        )
        next_parents = scratch.table(grandparents.coalesce(num_partitions))
        if next_parents.filter(col("root") != col("before")).isEmpty():
            return parents
        parents = next_parents.drop("before")
