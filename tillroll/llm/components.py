"""Connected components using the alternating small-star/large-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillroll.llm.frames import store


def union_edges(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a task-local union-find in place, labeling each node with the smallest index in its component."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (node, parent) with parent < node.

    The smallest node of a component has no row. No step increases the edge count or collects a node's neighbors:
    minima use partial aggregation, and are materialized before the join so that Spark can split it on skewed keys.
    """
    while not _is_star_forest(edges):
        edges = store(_large_star(store(_small_star(edges))))
    return edges.distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    new_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(
        new_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest parent of its parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    labels = edges.union(edges.select("parent", "parent"))
    return (
        labels.groupBy("node")
        .agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
