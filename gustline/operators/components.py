"""Connected components of a graph that is too large for one task.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). They never add edges, and converge quickly even for long chains.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, posexplode, when

from gustline.operators.lookup import join_lookup
from gustline.sources.scratch import RollingCheckpoint

_EDGES_PER_TASK = 500_000

_Store = Callable[[DataFrame], DataFrame]


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its component's minimum node, the `root`. Roots themselves are omitted."""
    oriented_df = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    graph_checkpoint = RollingCheckpoint()
    minima_checkpoint = RollingCheckpoint()
    graph_df = graph_checkpoint.store(oriented_df.filter("high != low").distinct())
    # The edge count never grows, so a small graph can stay in few tasks and files on any cluster.
    num_partitions = graph_df.count() // _EDGES_PER_TASK + 1

    def store_minima(df: DataFrame) -> DataFrame:
        return minima_checkpoint.store(df.coalesce(num_partitions))

    while not _branching_nodes(graph_df).coalesce(num_partitions).isEmpty():
        for step in (_large_star, _small_star):
            graph_df = graph_checkpoint.store(
                step(graph_df, store_minima).coalesce(num_partitions)
            )
    return graph_df.toDF("node", "root")


def _large_star(edges: DataFrame, store: _Store) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges.union(edges.select("low", "high")).toDF(
        "node", "neighbour"
    )
    minima_df = store(
        bidirectional_df.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    )
    return (
        join_lookup(bidirectional_df, minima_df, ["node"])
        .filter("neighbour > node")
        .select(col("neighbour").alias("high"), least("node", "lowest").alias("low"))
    )


def _small_star(edges: DataFrame, store: _Store) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    minima_df = store(edges.groupBy("high").agg(F.min("low").alias("lowest")))
    return (
        join_lookup(edges, minima_df, ["high"])
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _branching_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a lower neighbour and degree > 1. Empty once every component is a star."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees_df.filter("is_high = 1 AND edges > 1")
