"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

A top-level *routing tree* is built from a bounded sample. Each vector is assigned to one of its
nodes (the vector's cell), and cell pairs are pruned by their covering radii. If a cell is so small
that all its vectors must match (a clique), its links are counted without comparing them. Other
cells are split into blocks of a few cover trees each, and tasks traverse those trees in pairs. The
sample affects performance, never the result.

Pruning effectiveness depends on the data. For vectors spread uniformly over many dimensions, the
bounds prune nothing and all block pairs are compared: still exact, but quadratic.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm import blocks, linkage
from tallyhouse.llm.batches import to_struct_array
from tallyhouse.llm.blocks import Block, Columns, member_field
from tallyhouse.llm.cover_tree import (
    MARGIN,
    NODE_DTYPE,
    CoverTree,
    Points,
    cosine_to_distance,
    pairwise_distances,
    compute_cosine_links,
)
from tallyhouse.llm.frames import (
    Workspace,
    bounded_sample,
    digest,
    unwrap_rows,
    wrap_rows,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

MIN_COSINE = 0.9
TREE_SIZE = 4096
SAMPLE_ROWS = 4096

# Block capacity in vector components, and the fixed overhead added per vector.
BLOCK_VALUES = 1 << 20
VALUES_PER_VECTOR = 4

_MIN_SAMPLES_PER_CELL = 8
_TREES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "order": pa.binary(), "nodes": pa.binary()})
)


def group_embeddings(
    vectors: DataFrame,
    threshold: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tree_size: int = TREE_SIZE,
    block_values: int = BLOCK_VALUES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Group vectors by linking all pairs with a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. All input rows are returned with these columns
    added, overwriting any of the same name:

    - ``n_links``: the number of other rows directly linked to this row.
    - ``component_id``: the smallest id in the row's connected component, including its own.
    - ``kept``: whether ``component_id`` is the row's own id.
    - ``copy_of``: the smallest id with an identical vector, which represents this row in
      :func:`find_embedding_pairs`.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other and get identical
    results. A null id identifies a group only if the group has no other id. Empty input returns an
    empty DataFrame.

    Args:
        tree_size: maximum number of vectors per tree; a task compares two trees at a time.
        block_values: approximate number of vector components per block; a task holds two blocks,
            so its memory use does not grow with the vector dimension.
        sample_rows: maximum number of vectors sampled to build the routing trees.
    """
    rows = _with_vector_keys(vectors, id_column, vector_column)
    with Workspace(vectors.sparkSession) as workspace:
        index = _VectorIndex(
            workspace, rows, threshold, tree_size, block_values, sample_rows
        )
        block_pairs = index.meetings(in_cliques=False)
        block_links = linkage.compute_block_pair_links(
            block_pairs, _make_comparator(threshold), _split_into_pages
        )
        clique_links = linkage.compute_clique_links(index.nodes.where("is_clique"))
        links = workspace.materialize(block_links.unionByName(clique_links))
        groups = materialize(
            linkage.assign_components(index.nodes, links).where(col("n_links") > 0)
        )

    component_id = coalesce("component_id", "id")
    result_columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("id")),
        "copy_of": coalesce("copy_of", "id"),
    }
    return unwrap_rows(
        join_lookup(rows, groups.withColumnRenamed("id", "copy_of"), "digest"),
        result_columns,
    )


def find_embedding_pairs(
    vectors: DataFrame,
    threshold: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tree_size: int = TREE_SIZE,
    block_values: int = BLOCK_VALUES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the pairs of distinct vectors that :func:`group_embeddings` links.

    The output columns are ``low_id`` and ``high_id``. Exact duplicates are represented by their
    smallest id. Note that a large group of near-duplicates produces a very large number of pairs,
    which :func:`group_embeddings` avoids enumerating.
    """
    compare = _make_comparator(threshold)

    def iter_linked_pairs(
        left: Block, right: Block, is_same: bool
    ) -> Iterator[Columns]:
        adjacency = (
            np.triu(compare(left, right), 1) if is_same else compare(left, right)
        )
        left_nodes, right_nodes = (
            member_field(block, "node").to_numpy() for block in (left, right)
        )
        for row in np.flatnonzero(adjacency.any(1)):
            neighbors = right_nodes[adjacency[row]]
            yield np.full_like(neighbors, left_nodes[row]), neighbors

    rows = _with_vector_keys(vectors, id_column, vector_column)
    with Workspace(vectors.sparkSession) as workspace:
        index = _VectorIndex(
            workspace, rows, threshold, tree_size, block_values, sample_rows
        )
        block_pairs = index.meetings(in_cliques=True)
        pairs = blocks.map_block_pairs(
            block_pairs, iter_linked_pairs, "one", "other", pages=_split_into_pages
        )
        for side in ("one", "other"):
            pairs = join_lookup(
                pairs, index.nodes.select("node", "id").toDF(side, f"{side}_id"), side
            )
        ids = array_sort(array("one_id", "other_id"))
        return materialize(
            pairs.select(ids[0].alias("low_id"), ids[1].alias("high_id"))
        )


class _VectorIndex:
    """Index of distinct vectors, partitioned into routing-tree cells and blocks of cover trees."""

    def __init__(
        self,
        workspace: Workspace,
        rows: DataFrame,
        threshold: float,
        tree_size: int,
        block_values: int,
        sample_rows: int,
    ):
        if not -1 <= threshold <= 1:
            raise ValueError(f"a cosine lies between -1 and 1, not at {threshold}")
        self._reach = cosine_to_distance(threshold)
        valid_rows = rows.where(col("digest").isNotNull())
        self._crowns = _build_routing_trees(
            valid_rows, self._reach, tree_size, sample_rows
        )
        nodes = linkage.collapse_exact_duplicates(valid_rows, "vector")
        nodes = nodes.withColumn(
            "home", _assign_cell(col("vector"), self._crowns, self._reach)
        )
        self.nodes = workspace.materialize(nodes.select("*", "home.*").drop("home"))
        member = struct("node", "weight", "vector")
        cost = size("vector") + VALUES_PER_VECTOR
        packed_blocks = blocks.pack_blocks(
            self.nodes, col("cell"), member, cost, block_values
        )
        trees = _build_block_trees(col("members.vector"), tree_size)
        self._blocks = workspace.materialize(packed_blocks.withColumn("trees", trees))

    def meetings(self, in_cliques: bool) -> DataFrame:
        """Return candidate block pairs, including pairs within a clique only if ``in_cliques``."""
        nodes = self.nodes if in_cliques else self.nodes.where(~col("is_clique"))
        self_pairs = nodes.select("cell", col("cell").alias("other_cell")).distinct()
        pairs = [np.empty((0, 2), np.int64)]
        for dim, routing_tree in self._crowns.items():
            centres = routing_tree.centres(routing_tree.nodes)
            radii = _cell_radii(routing_tree)
            lower_bounds = pairwise_distances(centres, centres) - radii[:, None] - radii
            pairs.append(
                _cell_id(
                    dim, np.argwhere(np.triu(lower_bounds <= self._reach + MARGIN, 1))
                )
            )
        cross_pairs = pa.table(list(np.concatenate(pairs).T), names=self_pairs.columns)
        return blocks.pair_blocks(
            self._blocks,
            self_pairs.union(nodes.sparkSession.createDataFrame(cross_pairs)),
        )


def _with_vector_keys(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Wrap rows and add ``id``, ``vector`` and ``digest`` (null if the vector has no direction)."""
    vector = col(vector_column)
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = size(array_compact(vector)) == size(vector)
    has_direction = has_no_nulls & (max_abs > 0) & (max_abs < float("inf"))
    key = when(has_direction, digest(vector))
    return wrap_rows(vectors, id=col(id_column), vector=vector, digest=key)


def _build_routing_trees(
    rows: DataFrame, max_distance: float, tree_size: int, sample_rows: int
) -> dict[int, CoverTree]:
    """Build one routing tree per vector dimension in the sample.

    The finest cells are just small enough to be cliques.
    """
    row_count = rows.count()
    sample = bounded_sample(rows.select("vector"), sample_rows, row_count).toArrow()[
        "vector"
    ]
    samples_per_quarter_tree = len(sample) * tree_size // max(4 * row_count, 1)
    leaf_size = max(samples_per_quarter_tree, _MIN_SAMPLES_PER_CELL)
    return {
        dim: CoverTree.build(points, leaf_size, max(max_distance / 2 - MARGIN, MARGIN))
        for dim, _, points in _group_by_dimension(sample.combine_chunks())
    }


def _assign_cell(
    vector: Column, routing_trees: Mapping[int, CoverTree], max_distance: float
) -> Column:
    """Return a struct of the vector's ``cell`` and that cell's ``is_clique`` flag.

    Dimensions missing from the sample have only a root cell.
    """

    @arrow_udf("cell bigint, is_clique boolean")
    def route_vectors(vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(vectors), np.int64)
        is_clique = np.zeros(len(vectors), bool)
        for dim, row_indices, points in _group_by_dimension(vectors):
            node_indices = 0
            if dim in routing_trees:
                node_indices = routing_trees[dim].place(points.units)
                is_clique[row_indices] = (
                    2 * _cell_radii(routing_trees[dim])[node_indices]
                    <= max_distance - MARGIN
                )
            cells[row_indices] = _cell_id(dim, node_indices)
        return to_struct_array(cell=cells, is_clique=is_clique)

    return route_vectors(vector)


def _cell_id(dim: int, node_indices: np.ndarray | int) -> np.ndarray | int:
    return (dim << 32) + node_indices


def _cell_radii(routing_tree: CoverTree) -> np.ndarray:
    """Return each cell's radius: its scale, or the maximum distance for the catch-all root."""
    return np.append(2.0, routing_tree.nodes["scale"][1:])


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, Points]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        row_indices = np.flatnonzero(dims == dim)
        yield dim, row_indices, _to_points(vectors.take(row_indices))


def _to_points(vectors: pa.ListArray) -> Points:
    return Points(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _build_block_trees(block_vectors: Column, tree_size: int) -> Column:
    """Split a block's vectors into roughly equal chunks and build a serialized tree for each."""

    def iter_serialized_trees(
        vectors: pa.ListArray,
    ) -> Iterator[tuple[int, bytes, bytes]]:
        for chunk in np.array_split(
            np.arange(len(vectors)), math.ceil(len(vectors) / tree_size)
        ):
            tree = CoverTree.build(_to_points(vectors.take(chunk)))
            yield chunk[0], tree.order.tobytes(), tree.nodes.tobytes()

    @arrow_udf(from_arrow_type(_TREES_TYPE))
    def build_trees(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_serialized_trees(vectors.values)) for vectors in batch],
            _TREES_TYPE,
        )

    return build_trees(block_vectors)


def _split_into_pages(block: Block) -> list[Block]:
    """Split a block into pages, each holding one ``tree`` and its ``members``."""
    members = block["members"].values
    trees = block["trees"].values
    offsets = [*trees.field("start").to_pylist(), len(members)]
    return list(
        to_struct_array(members=pa.ListArray.from_arrays(offsets, members), tree=trees)
    )


def _deserialize_tree(page: Block) -> CoverTree:
    serialized = page["tree"].as_py()
    order = np.frombuffer(serialized["order"], "<i4")
    nodes = np.frombuffer(serialized["nodes"], NODE_DTYPE)
    return CoverTree(_to_points(member_field(page, "vector")), order, nodes)


def _make_comparator(threshold: float) -> linkage.Comparator:
    return lambda left, right: compute_cosine_links(
        _deserialize_tree(left), _deserialize_tree(right), threshold
    )
