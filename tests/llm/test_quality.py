import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.boosted_trees import BoostingParams, fit_forest
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.text_statistics import text_statistics
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_document(rng: random.Random, is_high_quality: bool) -> str:
    """Generate synthetic prose or low-quality text (a menu, all caps or one repeated word)."""
    words = generate_words(rng, rng.randint(20, 80))
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * len(words),
    ]
    return (
        " ".join(words).capitalize() + "."
        if is_high_quality
        else rng.choice(low_quality_texts)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_document(rng, doc_id % 3 > 0)) for doc_id in range(900)]
    return with_conflicting_columns(
        create_documents_df(spark, [*rows, *rows[:9], (None, rows[1][1])])
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(600)]
    rows += [(1, 0), (1, 1), (2, None), (4, 7), (None, 0), (5000, 0)]
    return create_df(spark, rows, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def classifier(corpus, labels):
    return QualityClassifier.fit(corpus, labels, max_rows=400)


def test_statistics_are_computed_independently_per_text():
    texts = ["Ab ab é.\n\nAb ab é.\n12 |", *(text or "" for text in EDGE_CASE_TEXTS)]

    batch_stats = text_statistics(pa.array(texts))

    expected = {"characters": 23, "words": 8, "lines": 3, "upper_share": 2 / 23}
    expected |= {"top_word_share": 4 / 8, "repeated_line_share": 1 / 3}
    assert {name: batch_stats[name][0] for name in expected} == expected
    for i, text in enumerate(texts):
        single_stats = {
            name: values[0]
            for name, values in text_statistics(pa.array([text])).items()
        }
        assert single_stats == pytest.approx(
            {name: values[i] for name, values in batch_stats.items()}
        )


def test_forest_matches_recursive_traversal_and_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = fit_forest(features[:2500], labels[:2500], BoostingParams())

    def traverse_tree(row: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 15:
            return forest.leaves[tree, node - 15]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + goes_right)

    scores = forest.probabilities(features[2500:])
    margins = [
        forest.bias + sum(traverse_tree(row, tree) for tree in range(50))
        for row in features[2500:2540]
    ]
    assert scores[:40] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )
    assert np.mean((scores >= 0.5) == labels[2500:]) > 0.97


def test_filters_unlabelled_documents_by_quality_and_preserves_columns(
    corpus, classifier
):
    filtered_df = classifier.keep_good(corpus.filter("doc_id >= 600"))

    assert filtered_df.columns == corpus.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(600, 900) if doc_id % 3
    ]


def test_model_is_independent_of_partitioning_and_round_trips_through_json(
    corpus, labels, classifier
):
    retrained = QualityClassifier.fit(
        corpus.repartition(5), labels.repartition(2), max_rows=400
    )

    assert (
        QualityClassifier.from_json(retrained.to_json()).to_json()
        == classifier.to_json()
    )


def test_scores_edge_case_and_long_texts(spark, classifier):
    docs_df = create_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS]))

    scores = dict(docs_df.select("text", classifier.score("text")).collect())

    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_keeps_all_documents_when_labels_are_empty(spark, corpus):
    empty_classifier = QualityClassifier.fit(
        corpus, create_df(spark, [], LABELS_SCHEMA)
    )

    assert empty_classifier.keep_good(corpus).count() == corpus.count()
    assert (
        collect_rows(empty_classifier.keep_good(create_documents_df(spark, []))) == []
    )
