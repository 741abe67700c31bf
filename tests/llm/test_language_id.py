import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterGrams,
    CharacterModel,
    probabilities,
)
from tallyhouse.llm.language_id import fit_language_identifier
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

# Synthetic syllables for three training languages and one that the model is never trained on.
SYLLABLES = {
    "aa": "ka ki ku ta ti na ni ma mi".split(),
    "bb": "ak ik uk at it an in am im".split(),
    "cc": "ко ки ку та ти на ни".split(),
    "unknown": "kkt tta mnu uui aak".split(),
}


def generate_text(rng: random.Random, language: str, n_words: int = 30) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def predict_languages(spark, identifier, texts: list) -> list[dict]:
    docs_df = create_documents_df(spark, enumerate(texts))
    predictions_df = docs_df.select("doc_id", identifier.predict("text").alias("found"))
    return [
        row["found"]
        for row in sorted(collect_rows(predictions_df), key=lambda row: row["doc_id"])
    ]


@pytest.fixture(scope="module")
def lessons(spark):
    rng = random.Random(0)
    rows = [
        (1, generate_text(rng, language), language)
        for language in ["aa", "bb", "cc"] * 500
    ]
    rows += [
        (None, None, "aa"),
        (2, "12 34", "digits"),
        (3, generate_text(rng, "unknown"), None),
    ]
    return with_conflicting_columns(create_documents_df(spark, [*rows, *rows[:5]]))


@pytest.fixture(scope="module")
def identifier(lessons):
    return fit_language_identifier(lessons)


def reference_kneser_ney(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 1 + 2 * (count_of_counts[2] + 1)
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_kneser_ney_and_sum_to_one():
    train_ngrams = CharacterGrams.of(
        pa.array(["The cat, the hat; THAT cat!", "a tattered hat"]), 3
    )
    counts = np.bincount(train_ngrams.per_text.values)
    model = CharacterModel.estimate(train_ngrams.distinct, counts)
    query_ngrams = CharacterGrams.of(pa.array(["that chat, zebra"]), 3).distinct

    reference_counts = Counter(
        dict(zip(map(tuple, train_ngrams.distinct), counts, strict=True))
    )
    expected = [
        reference_kneser_ney(reference_counts, tuple(ngram)) for ngram in query_ngrams
    ]
    assert probabilities([model], query_ngrams)[0] == pytest.approx(expected, rel=1e-5)
    th_trigrams = np.column_stack(
        np.broadcast_arrays(ord("t"), ord("h"), np.arange(ALPHABET_SIZE))
    )
    assert probabilities([model], th_trigrams.astype(np.uint32)).sum() == pytest.approx(
        1
    )


def test_classifies_unseen_texts_with_low_rejection_rate(spark, identifier):
    rng = random.Random(1)
    expected = ["aa", "bb", "cc"] * 200

    predictions = predict_languages(
        spark, identifier, [generate_text(rng, language) for language in expected]
    )

    assert identifier.languages == ["aa", "bb", "cc"]
    assert [row["best"] for row in predictions] == expected
    assert all(0.9 < row["score"] <= 1 for row in predictions)
    assert sum(row["rejected"] for row in predictions) <= 0.04 * len(expected)


def test_rejects_unknown_language(spark, identifier):
    rng = random.Random(2)

    predictions = predict_languages(
        spark, identifier, [generate_text(rng, "unknown") for _ in range(20)]
    )

    assert {(row["language"], row["rejected"]) for row in predictions} == {
        ("und", True)
    }
    assert "und" not in {row["best"] for row in predictions}


def test_prediction_uses_full_text_and_is_undetermined_only_without_letters(
    spark, identifier
):
    rng = random.Random(3)
    mixed_language_text = (
        f"{generate_text(rng, 'aa', 100_000)} {generate_text(rng, 'bb', 300_000)}"
    )
    texts = [mixed_language_text, *EDGE_CASE_TEXTS, *LONG_TEXTS, "\u0301", "²Ⅷ"]

    predictions = predict_languages(spark, identifier, texts)

    assert predictions[0]["best"] == "bb"
    for text, row in zip(texts, predictions, strict=True):
        assert (
            (row["best"] == "und")
            == (row["score"] == 0)
            == (row["cross_entropy"] is None)
        )
        assert (row["best"] != "und") == any(map(str.isalpha, text or ""))
    assert predict_languages(spark, identifier, texts[:0:-1]) == predictions[:0:-1]


def test_models_respect_max_grams(spark, lessons):
    bounded_identifier = fit_language_identifier(lessons, max_grams=150)

    assert all(
        25 < len(model.masses[-1].keys) <= 50 for model in bounded_identifier.models
    )
    assert (
        predict_languages(
            spark, bounded_identifier, [generate_text(random.Random(4), "bb")]
        )[0]["best"]
        == "bb"
    )


@pytest.mark.parametrize("max_grams", [2, 150])
def test_memory_limit_does_not_change_predictions(
    spark, lessons, identifier, max_grams
):
    rng = random.Random(5)
    texts = [
        *(generate_text(rng, language) for language in [*SYLLABLES] * 5),
        *EDGE_CASE_TEXTS,
    ]

    bounded_identifier = fit_language_identifier(lessons, max_grams=max_grams)

    assert predict_languages(spark, bounded_identifier, texts) == predict_languages(
        spark, identifier, texts
    )


def test_sharded_models_retain_rare_ngrams(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.spilled_models.SHARD_ENTRIES", 50)
    texts = ["The cat, the hat; THAT cat!", "a tattered hat", "東京タワー に 行く"]
    docs_df = create_documents_df(spark, [(1, text, "xx") for text in texts])

    models = fit_language_identifier(docs_df, max_grams=10).models

    train_ngrams = CharacterGrams.of(pa.array(texts), 4)
    reference_counts = Counter(
        map(tuple, train_ngrams.distinct[train_ngrams.per_text.values])
    )
    query_ngrams = CharacterGrams.of(pa.array([*texts, "that chat, zebra"]), 4).distinct
    expected = [
        reference_kneser_ney(reference_counts, tuple(ngram)) for ngram in query_ngrams
    ]
    assert probabilities(models, query_ngrams)[0] == pytest.approx(expected, rel=1e-5)


def test_ties_are_broken_by_language_name(spark):
    tied_identifier = fit_language_identifier(
        create_documents_df(spark, [(1, "same", "y"), (2, "same", "x")])
    )

    (prediction,) = predict_languages(spark, tied_identifier, ["same"])

    assert (prediction["best"], prediction["score"]) == ("x", pytest.approx(0.5))


def test_predicts_undetermined_when_training_data_is_empty(spark):
    empty_identifier = fit_language_identifier(create_documents_df(spark, []))

    assert [
        row["best"] for row in predict_languages(spark, empty_identifier, ["text"])
    ] == ["und"]
    assert predict_languages(spark, empty_identifier, []) == []
