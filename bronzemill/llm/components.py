"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from bronzemill.llm.frames import checkpoint_to_storage, aggregate_by_key
from bronzemill.scratch import scratch_folder


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the smallest reachable node) from a two-column edge list.

    The smallest node of each component and isolated nodes are omitted. Self-loops, duplicate
    edges and edges with a null endpoint are ignored. Neighbours are aggregated to their minimum
    before each shuffle and never collected into lists, so nodes may have any degree. A path of n nodes
    takes about log n iterations, each checkpointed to shared storage.
    """
    spark = pairs_df.sparkSession
    oriented_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("other"),
    )
    checkpoint_dir = scratch_folder(spark, "components")
    edges_df = checkpoint_to_storage(
        oriented_df.where(col("node") > col("other")).distinct(), checkpoint_dir
    )
    while not _is_star_forest(edges_df):
        previous_dir = checkpoint_dir
        checkpoint_dir = scratch_folder(spark, "components")
        edges_df = checkpoint_to_storage(
            _small_star(_large_star(edges_df)), checkpoint_dir
        )
        previous_dir.remove()
    return edges_df.withColumnRenamed("other", "component")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_smallest_neighbour(
    edges_df: DataFrame, neighbours_df: DataFrame
) -> DataFrame:
    return edges_df.join(
        aggregate_by_key(neighbours_df, "node", F.min("other").alias("smallest")),
        "node",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
    )
    return nodes_df.where(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = _symmetrize_edges(edges_df)
    larger_df = _with_smallest_neighbour(
        neighbours_df.where(col("other") > col("node")), neighbours_df
    )
    return larger_df.select(
        col("other").alias("node"), least("node", "smallest").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("other") == col("smallest"), col("node")).otherwise(
        col("other")
    )
    smaller_df = _with_smallest_neighbour(edges_df, edges_df)
    return smaller_df.select(
        source_node.alias("node"), col("smallest").alias("other")
    ).distinct()
