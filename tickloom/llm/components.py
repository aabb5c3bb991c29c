"""Compute connected components from an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its connected component.

    Each row of ``edges`` has a ``node`` and a smaller ``neighbour``. Every iteration picks each node's smallest
    neighbour as its parent. The edge to the parent is redirected to the grandparent (pointer jumping) and all other
    edges are moved to the parents of their endpoints, so path lengths halve until only star graphs remain.
    """
    edges = edges.checkpoint()
    while True:
        # Checkpoint the aggregate before joining so that AQE can split the skewed partition of a high-degree node.
        parents = (
            edges.groupBy("node").agg(F.min("neighbour").alias("parent")).checkpoint()
        )
        is_parent_edge = F.col("neighbour") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        new_dst = F.coalesce("neighbours_parent", "neighbour")
        edges = (
            edges.join(parents, "node")
            .join(parents.toDF("neighbour", "neighbours_parent"), "neighbour", "left")
            .filter(new_src != new_dst)
            .select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("neighbour"),
                (~is_parent_edge | F.col("neighbours_parent").isNotNull()).alias(
                    "moved"
                ),
            )
            .groupBy("node", "neighbour")
            .agg(F.max("moved").alias("moved"))
            .checkpoint()
        )
        if edges.filter(F.col("moved")).count() == 0:
            return edges.select("node", F.col("neighbour").alias("root"))
