"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and chains of length n collapse in about log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.operators.skew import with_group_stats
from studytrail.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    The minimum node itself is omitted from the result.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = checkpoint(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
    adjacency = with_group_stats(
        adjacency, ["node"], [F.min("neighbour").alias("least")], ["neighbour"]
    )
    return adjacency.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), F.least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges = with_group_stats(edges, ["high"], [F.min("low").alias("least")], ["low"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "high").alias("has_lower"),
    )
    return degrees.filter(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()
