"""Compute link counts and connected components from block comparisons without enumerating links.

Exact duplicates are first collapsed into one *node*, whose ``weight`` is their row count. A *link
summary* (``node``, ``links``, ``anchor``) holds a partial link count for a node and connects it to
an anchor node. Comparing two pages emits at most one summary per member, regardless of link count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
)

from tallyhouse.llm.arrays import component_labels
from tallyhouse.llm.blocks import (
    Block,
    Columns,
    Paginator,
    map_block_pairs,
    member_field,
    one_page,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import join_lookup

EDGES_PER_TASK = 1_000_000

# Returns a boolean adjacency matrix of left members (rows) by right members (columns).
Comparator = Callable[[Block, Block], np.ndarray]


def collapse_exact_duplicates(df: DataFrame, *content_columns: str) -> DataFrame:
    """Deduplicate by ``digest``, keeping the content, minimum ``id`` and row count (``weight``).

    The generated ``node`` id is nondeterministic until the result is materialized.
    """
    deduplicated = df.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("weight"),
        *(first(name).alias(name) for name in content_columns),
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def compute_block_pair_links(
    block_pairs: DataFrame, compare: Comparator, pages: Paginator = one_page
) -> DataFrame:
    """Compute link summaries for block pairs whose members have a ``node`` and a ``weight``."""

    def summarize_links(
        left: Block, right: Block, is_self_pair: bool
    ) -> Iterator[Columns]:
        adjacency = compare(left, right)
        if is_self_pair:
            np.fill_diagonal(adjacency, False)
        rows = np.flatnonzero(adjacency.any(1))
        columns = np.flatnonzero(adjacency.any(0))
        if not len(rows):
            return
        adjacency = adjacency[rows][:, columns]
        (left_nodes, left_weights), (right_nodes, right_weights) = (
            [
                member_field(block, name).to_numpy()[indices]
                for name in ("node", "weight")
            ]
            for block, indices in ((left, rows), (right, columns))
        )
        # Avoid double counting: in a self-comparison, the left side already counts every link.
        reverse_weights = np.zeros_like(left_weights) if is_self_pair else left_weights
        links = np.append(
            _sum_link_weights(adjacency, right_weights),
            _sum_link_weights(adjacency.T, reverse_weights),
        )
        nodes = np.append(left_nodes, right_nodes)
        yield nodes, links, nodes[_label_bipartite_components(adjacency)]

    return map_block_pairs(
        block_pairs, summarize_links, "node", "links", "anchor", pages=pages
    )


def compute_clique_links(members: DataFrame) -> DataFrame:
    """Compute link summaries for nodes known to be fully connected within their ``cell``."""
    members = members.select("cell", "node", "weight")
    cliques = members.groupBy("cell").agg(
        F.sum("weight").alias("total"),
        F.min("node").alias("anchor"),
        count("*").alias("nodes"),
    )
    joined = join_lookup(members, cliques.filter(col("nodes") > 1), "cell", "inner")
    return joined.select(
        "node", (col("total") - col("weight")).alias("links"), "anchor"
    )


def find_component_roots(link_summaries: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in materialized link summaries to its component's ``root``.

    Each task first contracts a bounded partition of the edges, which saves most distributed steps.
    """
    edges = link_summaries.filter(col("node") != col("anchor")).select("node", "anchor")
    partitioned = edges.repartition(edges.count() // EDGES_PER_TASK + 1)
    contracted = partitioned.mapInArrow(_contract_edges, "node bigint, anchor bigint")
    return find_connected_components(contracted, "node", "anchor")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(df, roots, "node").withColumn("root", coalesce("root", "node"))


def assign_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` (minimum member id) for each ``digest``."""
    members = with_roots(
        nodes.select("node", "digest", "id", "weight"),
        find_component_roots(link_summaries),
    )
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    members = join_lookup(
        join_lookup(members, link_counts, "node"), component_ids, "root"
    )
    n_links = col("weight") - 1 + coalesce("links", lit(0))
    return members.select("digest", "id", n_links.alias("n_links"), "component_id")


def _sum_link_weights(adjacency: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.broadcast_to(weights, adjacency.shape).sum(axis=1, where=adjacency)


def _label_bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Return component labels for rows, then columns, merging one edge per member in each pass."""
    n_rows = len(adjacency)
    labels = np.arange(sum(adjacency.shape))
    while adjacency.any():
        rows = np.flatnonzero(adjacency.any(1))
        columns = np.flatnonzero(adjacency.any(0))
        src = np.append(rows, adjacency.argmax(0)[columns])
        dst = n_rows + np.append(adjacency.argmax(1)[rows], columns)
        labels = component_labels(len(labels), labels[src], labels[dst])[labels]
        adjacency = adjacency & (labels[:n_rows, None] != labels[None, n_rows:])
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
        labels = component_labels(len(nodes), *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "anchor": nodes[labels]})
