"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves the length of a path, so the number of iterations is logarithmic in that length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.operators.skew import salted_left_join, with_key_totals
from postlane.scratch import IterationCheckpointer


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    current_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession)
    current_edges = checkpointer.store(
        current_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.store(
            _small_star(_large_star(current_edges)).distinct()
        )
    return current_edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbor, if it has a smaller one."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return salted_left_join(edges, min_neighbors, "low", ["high"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbor, and reconnect its other smaller neighbors to that neighbor."""
    edges_with_min = with_key_totals(
        edges, "high", ["low"], F.min("low").alias("smallest")
    )
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(high.alias("high"), F.col("smallest").alias("low"))
