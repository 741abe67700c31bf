import math
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.cover_tree import (
    CoverTree,
    Points,
    cosine_to_distance,
    compute_cosine_links,
    traverse,
)
from tallyhouse.llm.embedding_dedup import find_embedding_pairs, group_embeddings
from tests.llm.support import (
    create_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(seed: int, count: int, length: int) -> np.ndarray:
    """Generate vectors split equally among one tight cluster, loose clusters and random noise."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, length))
    group_size = count // 3
    tight_cluster = centres[0] + rng.normal(size=(group_size, length)) * 0.08
    loose_clusters = (
        centres[rng.integers(6, size=group_size)]
        + rng.normal(size=(group_size, length)) * 0.35
    )
    return rng.permutation(
        np.vstack(
            [tight_cluster, loose_clusters, rng.normal(size=(group_size, length))]
        )
    )


def are_close(one: list | None, other: list | None) -> bool:
    if not one or not other or len(one) != len(other) or None in one + other:
        return False
    norm_product = math.sqrt(sum(x * x for x in one) * sum(x * x for x in other))
    return (
        0 < norm_product < math.inf
        and sum(x * y for x, y in zip(one, other)) / norm_product >= 0.9
    )


@pytest.mark.parametrize("length", [2, 3, 16, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.6, 0.9, 0.999])
def test_cosine_links_match_brute_force(length, threshold):
    vectors = generate_clustered_vectors(length, 900, length)
    left, right = (
        CoverTree.build(Points(part), leaf_size=8) for part in np.split(vectors, [500])
    )

    expected = left.points.units @ right.points.units.T >= threshold
    assert np.array_equal(compute_cosine_links(left, right, threshold), expected)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(Points(generate_clustered_vectors(1, 1500, 3)), leaf_size=1)

    for node in tree.nodes:
        unit_vectors = tree.points.units
        children = tree.children(node)
        distances = np.linalg.norm(
            unit_vectors[tree.descendants(node)] - unit_vectors[node["centre"]], axis=1
        )
        assert (
            distances.max() == pytest.approx(node["radius"])
            and node["radius"] <= node["scale"]
        )
        assert all(children["scale"] <= node["scale"] / 2)
        assert node["centre"] in [*tree.leaves(node), *children["centre"]]
        for left, right in combinations(tree.centres(children), 2):
            assert np.linalg.norm(left - right) > node["scale"] / 2


def test_traversal_prunes_most_pairs_in_low_dimensions():
    tree = CoverTree.build(
        Points(np.random.default_rng(0).normal(size=(4000, 3))), leaf_size=8
    )

    groups = traverse(tree, tree, cosine_to_distance(0.99))
    num_comparisons = sum(
        len(rows) * len(columns)
        for rows, columns, is_guaranteed_match in groups
        if not is_guaranteed_match
    )
    assert num_comparisons < 0.15 * 4000**2


def test_groups_match_brute_force_with_multiple_blocks_and_edge_cases(spark):
    vectors = [
        *generate_clustered_vectors(2, 360, 6).tolist(),
        *generate_clustered_vectors(3, 60, 3).tolist(),
    ]
    vectors += [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1.0, None, 1.0],
        [1.0, None, 1.0],
        [7.0],
    ]
    vectors += [[math.nan, 1.0, 1.0], [-math.inf, 1.0, 1.0], *[vectors[0]] * 40]
    vectors += [[3.0, 1.0, 0.0, 0.0], [3.0, 0.0, 1.0, 0.0]]
    rows = [
        *enumerate(vectors, -3),
        (5, vectors[8]),
        (5, vectors[9]),
        (None, vectors[1]),
    ]
    ids, vectors = zip(*rows, strict=True)

    df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    result_df = group_embeddings(df, tree_size=20, block_values=500)

    expected = [
        {
            "vec_id": vec_id,
            "n_links": degree,
            "component_id": component_id,
            "kept": vec_id == component_id,
            "id": "mine",
        }
        for vec_id, (degree, component_id) in zip(
            ids, reference_connected_components(ids, vectors, are_close), strict=True
        )
    ]
    assert expected[-4]["n_links"] == 1
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_returns_each_pair_of_distinct_vectors_once(spark):
    vectors = generate_clustered_vectors(4, 150, 5).tolist()
    df = create_df(spark, enumerate([*vectors, *vectors[:20]]), VECTORS_SCHEMA)

    pairs = combinations(enumerate(vectors), 2)
    expected = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in pairs
        if are_close(left, right)
    ]
    assert (
        collect_sorted_tuples(find_embedding_pairs(df, tree_size=12, block_values=270))
        == expected
    )


def test_finds_pairs_of_unclustered_vectors_across_trees_and_blocks(spark):
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(400, 64))
    vectors = np.vstack(
        [originals, originals + rng.normal(size=originals.shape) * 0.48]
    )
    df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = list(
        map(
            tuple,
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
        )
    )
    assert 100 < len(expected) < 300
    assert (
        collect_sorted_tuples(
            find_embedding_pairs(df, tree_size=60, block_values=200 * 68)
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_embeddings(create_df(spark, [], VECTORS_SCHEMA))) == []
