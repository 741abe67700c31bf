"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents that share too few shingles with the rest of the corpus are filtered out, and identical
sets are deduplicated. The remaining sets are grouped by a common token into *families*, each with
a pivot. A family's *core* is so similar to the pivot that its links can be inferred: all its sets
are linked, and are counted without being compared. The core and the non-core sets each form one
cell in the prefix index, so even a million near-duplicates do not lengthen any posting list.
Candidate cell pairs from the index are compared block by block, as described in
:mod:`tallyhouse.llm.set_relations`.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    coalesce,
    col,
    element_at,
    lit,
    max_by,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import blocks, linkage
from tallyhouse.llm.arrays import Ragged, run_offsets
from tallyhouse.llm.blocks import Block, Columns, member_field
from tallyhouse.llm.frames import Workspace, unwrap_rows, wrap_rows
from tallyhouse.llm.set_relations import Entries, derive_links, probe_index
from tallyhouse.llm.shared_shingles import CLASS_SHIFT, find_shared_shingles
from tallyhouse.llm.shingles import (
    DEFAULT_SHINGLE_WIDTH,
    SIMILARITY_THRESHOLD,
    JaccardThreshold,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

# Capacity in tokens of a block compared by one task, and the fixed overhead added per set.
BLOCK_VALUES = 1 << 19
VALUES_PER_SET = 384


def group_by_jaccard(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    width: int = DEFAULT_SHINGLE_WIDTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Group documents by linking all pairs with a Jaccard similarity of at least ``threshold``.

    Similarity is computed over sets of ``width``-word shingles. Returns one row per input row: its
    integer id, ``n_shingles``, ``component_id`` (the smallest id in its connected component,
    including its own) and ``n_links`` (the number of other rows directly linked to it).

    A text with fewer than ``width`` words is a single shingle. A null text, or one without words,
    has no shingles and is never linked. The threshold is inclusive, and duplicate rows link to each
    other. A null id identifies a group only if the group has no other id. Other columns are
    ignored, and empty input returns an empty DataFrame. Texts are never truncated; shingles are
    compared by 64-bit hashes.

    Args:
        block_values: approximate number of tokens per block; a task holds two blocks at a time.
    """
    keyed_docs = _with_document_keys(docs, id_column, text_column)
    groups = _compute_groups(
        keyed_docs, JaccardThreshold(threshold), width, block_values, count_links=True
    )
    return groups.select(
        col("id.doc_id").alias(id_column),
        col("size").alias("n_shingles"),
        col("component_id.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    width: int = DEFAULT_SHINGLE_WIDTH,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`group_by_jaccard`.

    The row with the smallest id is kept (nulls last), with ties broken by text hash. Rows with the
    same id and text are deduplicated, even if the text is empty.
    """
    keyed_docs = _with_document_keys(docs, id_column, text_column)
    groups = _compute_groups(
        keyed_docs, JaccardThreshold(threshold), width, block_values, count_links=False
    )
    duplicate_ids = (
        groups.filter(col("id") != col("component_id")).select("id").distinct()
    )
    distinct_docs = keyed_docs.select("id", "row").dropDuplicates(["id"])
    return unwrap_rows(distinct_docs.join(duplicate_ids, "id", "left_anti"), {})


def _with_document_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    key = _row_key(col(id_column).cast("bigint"), xxhash64(text_column))
    return wrap_rows(docs, id=key, text=col(text_column))


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a composite key that sorts null ids last and distinguishes texts with the same id."""
    is_null_id = doc_id.isNull().alias("is_unnamed")
    return struct(is_null_id, doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def _compute_groups(
    keyed_docs: DataFrame,
    jaccard: JaccardThreshold,
    width: int,
    block_values: int,
    count_links: bool,
) -> DataFrame:
    """Return ``id``, ``size`` and ``component_id`` per row, plus ``n_links`` if ``count_links``."""
    with Workspace(keyed_docs.sparkSession) as workspace:
        shingle_sets = workspace.materialize(_sets(keyed_docs, jaccard, width))
        candidates = shingle_sets.filter(col("shared").isNotNull())
        nodes = workspace.materialize(
            linkage.collapse_exact_duplicates(candidates, "size", "shared", "tokens")
        )
        members = workspace.materialize(_assign_cells(nodes, jaccard, count_links))

        cell_pairs = _find_candidate_cell_pairs(
            workspace, members, jaccard, block_values
        )
        member = struct("node", "weight", "size", "tokens")
        cost = col("shared")
        packed_blocks = blocks.pack_blocks(
            members, col("cell"), member, cost + VALUES_PER_SET, block_values
        )
        block_pairs = blocks.pair_blocks(
            workspace.materialize(packed_blocks), cell_pairs
        )
        block_links = linkage.compute_block_pair_links(
            block_pairs, _make_comparator(jaccard)
        )
        clique_links = linkage.compute_clique_links(
            members.filter(_is_core(col("cell")))
        )
        groups = linkage.assign_components(
            nodes, workspace.materialize(block_links.unionByName(clique_links))
        )

        result_columns = [coalesce("component_id", "id").alias("component_id")]
        if count_links:
            result_columns.append(coalesce("n_links", lit(0)).alias("n_links"))
        return materialize(
            join_lookup(shingle_sets, groups.drop("id"), "digest").select(
                "id", "size", *result_columns
            )
        )


def _sets(keyed_docs: DataFrame, jaccard: JaccardThreshold, width: int) -> DataFrame:
    """Compute each row's shingle set.

    ``tokens`` and its length, ``shared``, are null if the set cannot reach the threshold.
    """
    size = col("size")
    shared_count = F.size("tokens").cast("bigint")
    # Upper bound on similarity: a set's best possible match contains exactly its shared shingles.
    is_candidate = (size > 0) & jaccard.links(shared_count, size, shared_count)
    return find_shared_shingles(keyed_docs.select("id.*", "text"), width).select(
        _row_key(col("doc_id"), col("text_hash")).alias("id"),
        "digest",
        "size",
        when(is_candidate, shared_count).alias("shared"),
        when(is_candidate, col("tokens")).alias("tokens"),
    )


def _prefix_length(jaccard: JaccardThreshold) -> Column:
    """Return the length of the shared-token prefix that any matching set must overlap."""
    min_overlap = _integer_divide(
        jaccard.part * col("size") + jaccard.whole - 1, jaccard.whole
    )
    return (col("shared") - min_overlap + 1).cast("int")


def _assign_cells(
    nodes: DataFrame, jaccard: JaccardThreshold, count_links: bool
) -> DataFrame:
    """Assign each node a ``cell``: its family token, negated for core nodes.

    The family token is the first token of the highest frequency class in the set's prefix. Rare
    tokens introduced by edits do not change it, and sets that share it would all appear in the
    same posting list anyway.
    """
    prefix_end = element_at("tokens", _prefix_length(jaccard))
    class_start = shiftleft(shiftright(prefix_end, CLASS_SHIFT), CLASS_SHIFT)
    nodes = nodes.withColumn(
        "family", F.filter("tokens", lambda token: token >= class_start)[0]
    )

    size, pivot = col("size"), col("pivot")
    pivot_score = struct(col("shared") / size, col("tokens")[0], "shared", "node")
    pivots = nodes.groupBy("family").agg(
        max_by(struct("node", "size", "shared", "tokens"), pivot_score).alias("pivot")
    )
    overlap = F.size(array_intersect("tokens", pivot["tokens"])).cast("bigint")
    if count_links:
        # Lower bound on overlap: two sets share at least the pivot tokens that both contain.
        is_core = jaccard.links(2 * overlap - pivot["shared"], size, size)
    else:
        # When only components are needed, it is enough for the core to be connected via the pivot.
        is_core = jaccard.links(overlap, size, pivot["size"]) | (
            col("node") == pivot["node"]
        )
    cell = when(is_core, -col("family")).otherwise(col("family")).alias("cell")
    members = join_lookup(nodes, pivots, "family", "inner")
    return members.select("node", "weight", "size", "shared", "tokens", cell)


def _is_core(cell: Column) -> Column:
    return cell < 0


def _find_candidate_cell_pairs(
    workspace: Workspace,
    members: DataFrame,
    jaccard: JaccardThreshold,
    block_values: int,
) -> DataFrame:
    """Find candidate cell pairs using the prefix index, excluding self-pairs of core cells."""
    prefix = F.slice("tokens", 1, _prefix_length(jaccard))
    remaining_tokens = col("shared") - col("position")
    max_match_size = _integer_divide(
        (jaccard.part + jaccard.whole) * remaining_tokens, jaccard.part
    ) - col("size")
    entries = (
        members.select(
            "cell", "size", "shared", posexplode(prefix).alias("position", "token")
        )
        .groupBy("token", col("cell").alias("holder"))
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )

    # Shards target half a block, so only those with an unusually long posting list need splitting.
    capacity = block_values // len(Entries._fields)
    (max_entries,) = members.agg(F.sum(_prefix_length(jaccard))).first()
    shard = pmod(xxhash64("token"), lit(2 * (max_entries or 0) // capacity + 1))
    entry = struct(*Entries._fields)
    index = workspace.materialize(
        blocks.pack_blocks(entries, shard, entry, lit(1), capacity)
    )

    block_pairs = blocks.pair_blocks(
        index, index.select("cell", col("cell").alias("itself")).distinct()
    )
    cell_pairs = blocks.map_block_pairs(
        block_pairs, _probe_block_pair, "low", "high"
    ).distinct()
    return cell_pairs.filter((col("low") != col("high")) | ~_is_core(col("low")))


def _probe_block_pair(left: Block, right: Block, is_same: bool) -> Iterator[Columns]:
    lhs, rhs = (
        Entries(*(member_field(block, name).to_numpy() for name in Entries._fields))
        for block in (left, right)
    )
    for build_side, probe_side in [(lhs, rhs)] if is_same else [(lhs, rhs), (rhs, lhs)]:
        for pair in probe_index(build_side, probe_side):
            low, high = np.minimum(*pair), np.maximum(*pair)
            sort_order = np.lexsort((high, low))
            unique_indices = sort_order[
                run_offsets(low[sort_order], high[sort_order])[:-1]
            ]
            yield low[unique_indices], high[unique_indices]


def _make_comparator(jaccard: JaccardThreshold) -> linkage.Comparator:
    def extract_sets(block: Block) -> tuple[Ragged, np.ndarray]:
        tokens = member_field(block, "tokens")
        sizes = member_field(block, "size")
        return Ragged.from_arrow(tokens), sizes.to_numpy()

    return lambda left, right: derive_links(
        *extract_sets(left), *extract_sets(right), jaccard
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
