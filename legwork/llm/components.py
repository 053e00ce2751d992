"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from legwork.operators.joins import join_lookup
from legwork.workspace import materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node (the root) of its connected component.

    Input edges point from a ``node`` to a smaller ``parent``. The result has one row per non-root
    node. Each iteration applies pointer jumping to a node's minimum parent and reattaches the
    node's other edges to that parent. Path lengths halve, so the iteration count is polylogarithmic
    (Liu and Tarjan, 2019), and the edge count never grows. High-degree nodes are handled only
    through aggregations and joins.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")
    edges = materialize_parquet(
        edges.select(node, parent, lit(True).alias("moved")), "links"
    )
    while not edges.filter("moved").isEmpty():
        min_parents = edges.groupBy(node).agg(F.min(parent).alias("lowest"))
        joined = join_lookup(edges, min_parents, ["node"])
        joined = join_lookup(joined, min_parents.toDF("parent", "beyond"), ["parent"])
        src = when(parent == min_parent, node).otherwise(min_parent)
        dst = coalesce("beyond", parent)
        changed = (parent != min_parent) | col("beyond").isNotNull()
        endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        updated = joined.filter(src != dst).select(*endpoints, changed.alias("moved"))
        edges = materialize_parquet(
            updated.groupBy(node, parent).agg(F.max("moved").alias("moved")), "links"
        )
    return edges.drop("moved")
