import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.llm.minhash import MinHash, group_by_minhash
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    are_alike,
    create_documents_df,
    apply_random_edits,
    create_df,
    generate_words,
    generate_near_duplicate_corpus,
    reference_connected_components,
    shingles_of,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, get_physical_plan, collect_rows


def test_fingerprints_are_equal_iff_shingle_sets_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *LONG_TEXTS, LONG_TEXTS[0] + "y"]
    docs_df = create_documents_df(spark, enumerate(texts))

    rows = collect_rows(
        docs_df.select("text", MinHash().fingerprint("text").alias("print"))
    )

    pairs = {(frozenset(shingles_of(row["text"])), row["print"]) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[frozenset()] == b"\xff" * 512


def test_estimates_jaccard_similarity_without_bias(spark):
    rng, minhash = random.Random(0), MinHash()
    originals = (generate_words(rng, 200) for _ in range(300))
    pairs = [
        (" ".join(words), apply_random_edits(rng, words, rng.randint(0, 60)))
        for words in originals
    ]
    fingerprint_cols = {
        f"{name}_print": minhash.fingerprint(name) for name in ("one", "other")
    }
    fingerprints_df = create_df(spark, pairs, "one string, other string").withColumns(
        fingerprint_cols
    )

    errors = []
    for row in collect_rows(
        fingerprints_df.withColumn("likeness", minhash.likeness(*fingerprint_cols))
    ):
        left = shingles_of(row["one"])
        right = shingles_of(row["other"])
        errors.append(row["likeness"] - len(left & right) / len(left | right))

    assert max(map(abs, errors)) < 0.17
    assert sum(errors) / len(errors) == pytest.approx(0, abs=0.01)


def test_similarity_uses_input_column_when_shadowed_by_alias(spark):
    minhash = MinHash()
    docs_df = create_documents_df(spark, [(1, "some text")])
    fingerprints_df = docs_df.select(
        minhash.fingerprint("text").alias("one")
    ).withColumn("other", col("one"))

    null_similarity = minhash.likeness("one", lit(None).cast("binary"))
    result_df = fingerprints_df.select(
        F.hex("one").alias("one"), minhash.likeness("one", "other"), null_similarity
    )

    assert result_df.first()[1:] == (1.0, None)


def test_inline_fingerprint_comparison_uses_single_python_eval_node(spark):
    minhash = MinHash()
    pairs_df = create_df(
        spark, [("a b", "A  b"), ("a b", "c"), (None, "")], "one string, other string"
    )

    similarity = minhash.likeness(
        minhash.fingerprint("one"), minhash.fingerprint("other")
    )
    result_df = pairs_df.select("other", similarity)

    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert dict(result_df.collect()) == {"A  b": 1.0, "c": 0.0, "": 1.0}


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = [
        *generate_near_duplicate_corpus(4),
        (2000, LONG_TEXTS[1]),
        (2001, LONG_TEXTS[1] + " end"),
    ]
    ids, texts = zip(*rows, strict=True)

    result_df = group_by_minhash(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    groups = zip(
        ids,
        reference_connected_components(ids, list(map(shingles_of, texts)), are_alike),
        strict=True,
    )
    assert_same_rows(
        result_df,
        [
            {"doc_id": doc_id, "component_id": component_id}
            for doc_id, (_, component_id) in groups
        ],
    )


def test_bucket_is_fully_verified_when_first_member_has_few_matches(spark):
    rows = generate_near_duplicate_corpus(5)[:-12]
    minhash = MinHash(bands=1, band_size=1)
    docs_df = create_documents_df(spark, rows)
    fingerprints = dict(
        docs_df.select("doc_id", F.hex(minhash.fingerprint("text"))).collect()
    )
    items = [(fingerprints[doc_id], shingles_of(text)) for doc_id, text in rows]

    actual = dict(group_by_minhash(docs_df, minhash=minhash).collect())

    ids = [doc_id for doc_id, _ in rows]
    bucket_components = reference_connected_components(
        ids, items, lambda a, b: a[0] == b[0] and are_alike(a[1], b[1])
    )
    exact_components = dict(
        zip(
            ids,
            reference_connected_components(
                ids, items, lambda a, b: are_alike(a[1], b[1])
            ),
        )
    )
    for doc_id, (_, component_id) in zip(ids, bucket_components, strict=True):
        assert (
            actual[doc_id] == actual[component_id]
            and exact_components[actual[doc_id]][1] == exact_components[doc_id][1]
        )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_by_minhash(create_documents_df(spark, []))) == []
