"""Connected components using alternating large-star and small-star operations.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and paths shrink by a constant factor in each iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from shoptally.operators.skew import join_skewed
from shoptally.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by its minimum node (which gets no row)."""
    oriented = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(oriented.filter(col("high") != col("low")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_skewed(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(child_node.alias("high"), col("lowest").alias("low"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each component is a star, meaning every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return degrees.filter(col("is_leaf") & (col("links") > 1)).isEmpty()
