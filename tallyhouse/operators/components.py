"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of edges never
grows, and in practice a chain of any length converges in a logarithmic number of iterations.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import Scratch


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    # Delete each iteration's scratch table as soon as the next one is written.
    with ExitStack() as previous_scratch:
        while True:
            scratch = Scratch(edges.sparkSession)
            oriented_edges = scratch.materialize(oriented_edges)
            previous_scratch.close()
            if _is_star_forest(oriented_edges):
                scratch.keep_until_exit()
                return oriented_edges.toDF("node", "root")
            previous_scratch.enter_context(scratch)
            oriented_edges = _small_star(_large_star(oriented_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = join_lookup(edges, min_neighbours, "low")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = join_lookup(edges, min_neighbours, "high")
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return node_stats.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
