"""Cover trees and dual-tree traversal for cosine similarity search over blocks of vectors.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006. Distances are
between unit vectors, so a cosine of at least ``c`` is a distance of at most ``sqrt(2 - 2c)``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import run_offsets

# Safety margin for pruning or accepting a pair by its bounds; far above distance rounding error.
MARGIN = 1e-6
LEAF_SIZE = 64

_ROWS_PER_BATCH = 256

# A node contains the points ``order[start:stop]``, all within ``radius`` of its centre.
# Points before ``leaves_stop`` are its direct leaves; the rest belong to its child nodes.
NODE_DTYPE = np.dtype(
    [
        (name, "<i4")
        for name in ("centre", "start", "leaves_stop", "stop", "child", "child_stop")
    ]
    + [("scale", "<f8"), ("radius", "<f8")]
)


def cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def pairwise_distances(
    left_unit_vectors: np.ndarray, right_unit_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left_unit_vectors @ right_unit_vectors.T, 0))


class Points:
    """Finite, non-zero vectors of the same dimension."""

    def __init__(self, vectors: np.ndarray):
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.units = self.vectors / np.sqrt(self.squares)[:, None]


@dataclass(frozen=True)
class CoverTree:
    """A cover tree whose scale halves at each level.

    A node's children cover its points at half its scale, and their centres are separated by more
    than that distance. The first child shares the node's centre. Small children are collapsed
    into leaves of the parent. Levels at which a node would not split are skipped.
    """

    points: Points
    order: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(
        cls, points: Points, leaf_size: int = LEAF_SIZE, min_scale: float = MARGIN
    ) -> "CoverTree":
        """Build a tree whose scales are power-of-two multiples of ``min_scale``."""
        order = np.arange(len(points.units), dtype="<i4")
        queue, nodes = [(0, len(order), math.inf)], []
        for start, stop, max_scale in queue:
            point_indices = order[start:stop].copy()
            unit_vectors = points.units[point_indices]
            radius = np.linalg.norm(unit_vectors - unit_vectors[0], axis=1).max()
            scale = min(
                max_scale,
                min_scale * 2 ** math.ceil(math.log2(max(radius / min_scale, 1))),
            )
            leaves_stop, first_child = stop, len(queue)
            if len(point_indices) > leaf_size and scale > min_scale:
                centres = _greedy_net(unit_vectors, scale / 2)
                centres[np.bincount(centres)[centres] <= leaf_size] = -1
                sort_indices = np.argsort(centres, kind="stable")
                order[start:stop] = point_indices[sort_indices]
                leaves_stop = start + np.count_nonzero(centres < 0)
                offsets = start + run_offsets(centres[sort_indices])
                queue += [
                    (*span, scale / 2)
                    for span in pairwise(offsets[offsets >= leaves_stop])
                ]
            nodes.append(
                (
                    point_indices[0],
                    start,
                    leaves_stop,
                    stop,
                    first_child,
                    len(queue),
                    scale,
                    radius,
                )
            )
        return cls(points, order, np.array(nodes, NODE_DTYPE))

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points.units[nodes["centre"]]

    def children(self, node: np.void) -> np.ndarray:
        return self.nodes[node["child"] : node["child_stop"]]

    def leaves(self, node: np.void) -> np.ndarray:
        return self.order[node["start"] : node["leaves_stop"]]

    def descendants(self, node: np.void) -> np.ndarray:
        return self.order[node["start"] : node["stop"]]

    def place(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the node index each point reaches by following covering children from the root."""
        assignments = np.zeros(len(unit_vectors), np.int64)
        for node_index, node in enumerate(self.nodes):
            children = self.children(node)
            if len(children):
                point_indices = np.flatnonzero(assignments == node_index)
                is_covered = (
                    pairwise_distances(
                        unit_vectors[point_indices], self.centres(children)
                    )
                    <= children["scale"]
                )
                assignments[point_indices] = np.where(
                    is_covered.any(1), node["child"] + is_covered.argmax(1), node_index
                )
        return assignments


def compute_cosine_links(
    left: CoverTree, right: CoverTree, threshold: float
) -> np.ndarray:
    """Return a left-by-right boolean matrix of pairs with cosine similarity >= ``threshold``."""
    adjacency = np.zeros((len(left.order), len(right.order)), bool)
    for rows, columns, is_definite_match in traverse(
        left, right, cosine_to_distance(threshold)
    ):
        if is_definite_match:
            adjacency[np.ix_(rows, columns)] = True
        elif len(rows) and len(columns):
            _compare(left.points, rows, right.points, columns, threshold, adjacency)
    return adjacency


def traverse(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Run a dual-tree traversal, yielding groups of points that may be within ``max_distance``.

    A node pair is pruned if its lower distance bound exceeds ``max_distance``, and is yielded as
    a definite match if its upper bound is within it. Other pairs are expanded into their children.
    """
    stack = [(left.nodes[:1], right.nodes[:1])]
    while stack:
        left_nodes, right_nodes = stack.pop()
        distances = pairwise_distances(
            left.centres(left_nodes), right.centres(right_nodes)
        )
        radius_sums = left_nodes["radius"][:, None] + right_nodes["radius"]
        for row, column in np.argwhere(
            distances - radius_sums <= max_distance + MARGIN
        ):
            left_node = left_nodes[row]
            right_node = right_nodes[column]
            if (
                distances[row, column] + radius_sums[row, column]
                <= max_distance - MARGIN
            ):
                yield left.descendants(left_node), right.descendants(right_node), True
                continue
            yield left.leaves(left_node), right.leaves(right_node), False
            yield from _descend(left, left_node, right, right_node, max_distance)
            for columns, rows, is_definite_match in _descend(
                right, right_node, left, left_node, max_distance
            ):
                yield rows, columns, is_definite_match
            stack.append((left.children(left_node), right.children(right_node)))


def _descend(
    query_tree: CoverTree,
    query_node: np.void,
    ref_tree: CoverTree,
    ref_node: np.void,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Search the subtrees of ``ref_node`` for matches to the leaves (radius 0) of ``query_node``."""
    stack = [(query_tree.leaves(query_node), ref_node)]
    while stack:
        leaves, parent = stack.pop()
        children = ref_tree.children(parent)
        if not (len(leaves) and len(children)):
            continue
        child_distances = pairwise_distances(
            ref_tree.centres(children), query_tree.points.units[leaves]
        )
        for child, distances in zip(children, child_distances, strict=True):
            is_definite_match = distances + child["radius"] <= max_distance - MARGIN
            candidates = leaves[
                ~is_definite_match
                & (distances - child["radius"] <= max_distance + MARGIN)
            ]
            yield leaves[is_definite_match], ref_tree.descendants(child), True
            yield candidates, ref_tree.leaves(child), False
            stack.append((candidates, child))


def _compare(
    left: Points,
    rows: np.ndarray,
    right: Points,
    columns: np.ndarray,
    threshold: float,
    adjacency: np.ndarray,
) -> None:
    """Update ``adjacency``, prefiltering pairs conservatively in float32 and verifying in float64."""
    right_float32 = right.units[columns].astype(np.float32).T
    error_bound = (len(right_float32) + 4) * float(np.finfo(np.float32).eps)
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch_rows = rows[start : start + _ROWS_PER_BATCH]
        is_candidate = (
            left.units[batch_rows].astype(np.float32) @ right_float32
            >= threshold - error_bound
        )
        left_indices = batch_rows[is_candidate.any(1)]
        right_indices = columns[is_candidate.any(0)]
        dot_products = left.vectors[left_indices] @ right.vectors[right_indices].T
        cosines = dot_products / np.sqrt(
            np.outer(left.squares[left_indices], right.squares[right_indices])
        )
        adjacency[np.ix_(left_indices, right_indices)] = cosines >= threshold


def _greedy_net(unit_vectors: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point to the first centre within ``scale``; an uncovered point becomes a centre."""
    centres = np.arange(len(unit_vectors))
    remaining = centres.copy()
    while len(remaining):
        coverage = (
            unit_vectors[remaining[:_ROWS_PER_BATCH]] @ unit_vectors[remaining].T
            >= 1 - scale**2 / 2
        )
        np.fill_diagonal(coverage, True)
        is_unassigned = np.ones(len(remaining), bool)
        for index, is_covered in enumerate(coverage):
            if is_unassigned[index]:
                centres[remaining[is_covered & is_unassigned]] = remaining[index]
                is_unassigned &= ~is_covered
        remaining = remaining[is_unassigned]
    return centres
