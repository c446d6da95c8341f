"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and a path of n nodes converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup
from tiffin.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Roots and isolated nodes are omitted from the result.
    """
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    graph_df = materialize(
        directed_df.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(graph_df):
        graph_df = materialize(_small_star(_large_star(graph_df)))
    return graph_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node"))


def _min_neighbour(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = lookup(
        edges_df, _min_neighbour(edges_df).withColumnRenamed("node", "root"), "root"
    )
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_df = lookup(edges_df, _min_neighbour(edges_df), "node", "inner")
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("smallest"))
    )
    return nodes_df.filter(
        (F.col("degree") > 1) & (F.col("smallest") < F.col("node"))
    ).isEmpty()
