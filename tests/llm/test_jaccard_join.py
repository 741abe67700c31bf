import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.arrays import Ragged, lengths_to_offsets
from tallyhouse.llm.jaccard_join import drop_near_duplicates, group_by_jaccard
from tallyhouse.llm.set_relations import (
    Entries,
    derive_links,
    count_overlaps,
    probe_index,
)
from tallyhouse.llm.shingles import JaccardThreshold, shingle_sets
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    are_alike,
    create_documents_df,
    generate_near_duplicate_corpus,
    reference_connected_components,
    shingles_of,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, collect_rows


def to_ragged(sets: list[set[int]]) -> Ragged:
    values = np.array([value for members in sets for value in sorted(members)])
    return Ragged(values, lengths_to_offsets([len(members) for members in sets]))


def expected_groups(rows: list, percent: int = 75, width: int = 5) -> list[dict]:
    ids = [row[0] for row in rows]
    sets = [shingles_of(row[1], width) for row in rows]
    components = reference_connected_components(
        ids, sets, lambda left, right: are_alike(left, right, percent)
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "n_links": n_links,
        }
        for doc_id, shingles, (n_links, component_id) in zip(
            ids, sets, components, strict=True
        )
    ]


def test_hashed_shingles_preserve_overlap_counts():
    texts = [text or "" for _, text in generate_near_duplicate_corpus(0)] + [
        "a\0",
        "a\0\0",
        "abcdefgh" * 2,
    ]
    sets = list(map(shingles_of, texts))
    hashed = shingle_sets(pa.array(["skipped", *texts])[1:])

    expected = [[len(left & right) for right in sets] for left in sets]
    assert count_overlaps(hashed, hashed).tolist() == expected


def test_block_skipping_keeps_all_entries_passing_position_filter():
    rng = np.random.default_rng(0)
    entries = Entries(
        rng.integers(9, size=400), np.arange(400), *rng.integers(1, 14, (2, 400))
    )
    indexed = entries.take(entries.token != 4)

    candidate_pairs = [
        pair
        for batch in probe_index(indexed, entries)
        for pair in zip(*batch, strict=True)
    ]

    assert sorted(candidate_pairs) == [
        (probe_id, indexed_id)
        for token, probe_id, size, max_size in zip(*entries, strict=True)
        for indexed_token, indexed_id, indexed_size, indexed_max_size in zip(
            *indexed, strict=True
        )
        if token == indexed_token
        and indexed_size <= min(size, max_size)
        and size <= indexed_max_size
    ]


@pytest.mark.parametrize("seed", range(5))
def test_links_derived_from_a_pivot_are_exact(seed):
    rng = random.Random(seed)
    sets = [
        set(range(40)) ^ set(rng.sample(range(60), rng.randint(0, 14)))
        for _ in range(300)
    ]
    left = to_ragged(sets[:70])
    right = to_ragged(sets[70:])

    links = derive_links(
        left, left.lengths, right, right.lengths, JaccardThreshold(0.75)
    )

    assert links.tolist() == [[are_alike(a, b) for b in sets[70:]] for a in sets[:70]]


def test_groups_match_brute_force_across_blocks_and_edge_cases(spark):
    rows = generate_near_duplicate_corpus(1)
    rows += [(1001, "k l m n o p q"), (1002, "k l m n o p q r")]

    result_df = group_by_jaccard(
        with_conflicting_columns(create_documents_df(spark, rows)), block_values=6000
    )

    expected = expected_groups(rows)
    assert expected[-1]["component_id"] == 1001
    assert_same_rows(result_df, expected)


def test_groups_are_exact_with_frequent_shingles_and_split_posting_lists(spark):
    rng = random.Random(2)
    texts = (" ".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(120))
    rows = list(enumerate(texts))

    result_df = group_by_jaccard(
        create_documents_df(spark, rows), threshold=0.6, width=2, block_values=40
    )

    assert_same_rows(result_df, expected_groups(rows, percent=60, width=2))


def test_long_texts_are_not_truncated(spark):
    unbroken_text, long_text = LONG_TEXTS
    extended_text = long_text + "".join(f" v{i}" for i in range(20_000))
    rows = list(
        enumerate(
            [
                unbroken_text,
                unbroken_text + "y",
                long_text,
                long_text + " more",
                extended_text,
            ]
        )
    )

    assert_same_rows(
        group_by_jaccard(create_documents_df(spark, rows)), expected_groups(rows)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        row
        for row in generate_near_duplicate_corpus(3)[:-1]
        if row[1] not in EDGE_CASE_TEXTS[:5]
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (900, None), (900, None), (901, "")])
    )

    deduplicated_df = drop_near_duplicates(docs_df, block_values=6000)

    expected_ids = {row["component_id"] for row in expected_groups(rows)} | {900, 901}
    assert deduplicated_df.columns == docs_df.columns
    expected = [{"doc_id": doc_id, "id": "mine"} for doc_id in expected_ids]
    assert_same_rows(deduplicated_df.select("doc_id", "id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_by_jaccard(create_documents_df(spark, []))) == []
