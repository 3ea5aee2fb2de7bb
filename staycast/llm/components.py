"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.operators.skew import join_salted
from staycast.scratch import stored


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node points to at most one root and no root has an outgoing edge."""
    endpoints_df = edges.unpivot([], ["node", "root"], "role", "end")
    has_outgoing = F.bool_or(F.col("role") == "node")
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("n"), has_outgoing.alias("points")
    )
    return degrees_df.filter("points AND n > 1").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    min_roots_df = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    large_star_df = join_salted(edges, min_roots_df, "root", "left")
    large_star_df = large_star_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    )

    small_star_df = large_star_df.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node"))
    )
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return small_star_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``node, root`` row for each non-root node in a two-column edge list.

    The root is the smallest node in its component. The edge count never increases, and the number
    of iterations is roughly logarithmic in it.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    edges = stored(edges.select(*endpoints).filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stored(_contract_edges(edges), "edges")
    return edges
