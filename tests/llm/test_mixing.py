import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tallyhouse.llm.text_statistics import word_count_and_prose_share
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_rows, collect_sorted_tuples

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, words bigint, worth double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {
        source: budget * weights[source] / sum(map(weights.get, sizes))
        for source in sizes
    }
    capped_targets = {
        source: 3.0 * size
        for source, size in sizes.items()
        if targets[source] > 3 * size
    }
    if not capped_targets:
        return targets
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return capped_targets | reference_targets(
        uncapped_sizes, weights, budget - sum(capped_targets.values())
    )


def test_sources_meet_targets_using_full_epochs_first(spark):
    rng = random.Random(0)
    doc_counts = {
        "": 150,
        "B": 2,
        "a": 3000,
        "b": 190,
        "hollow": 0,
        "é": 60,
        "🙂": 400,
        None: 500,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    quality_scores = [1.0, 0.2, None, 0.0, -1.0, math.nan, math.inf]
    rows = [
        (n, source, rng.randint(0, 40), rng.choice(quality_scores))
        for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "a", 5, 1.0),
        (-1, "hollow", None, 1.0),
        (-2, "a", -9, 1.0),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SIZED_DOCUMENTS_SCHEMA))

    def collect_mix_plan(df):
        plan_df = plan_mix(df, cyclic_weights([1, 2, 3]), col("words"), col("worth"))
        return collect_rows(plan_df.drop("worth"))

    plan_rows = collect_mix_plan(docs_df)
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows_by_source[source])
        for source in doc_counts
    }
    weights = {source: i % 3 + 1 for i, source in enumerate(doc_counts)}
    for source, target in reference_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        assert (
            abs(
                sum(row["size"] * row["repeats"] for row in rows_by_source[source])
                - target
            )
            <= 40
        )
        for row in rows_by_source[source]:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            epochs = target / sizes[source] if row["size"] else 0
            assert math.floor(epochs) <= row["repeats"] <= math.ceil(epochs) <= 3
    assert len(plan_rows) == len(rows) and plan_rows[0]["key"] == "mine"
    assert_same_rows(collect_mix_plan(docs_df.repartition(7)), plan_rows)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    rows = [(n, "web", 1, 4.0 if n % 2 else 1.0) for n in range(20_000)] + [
        (-1, "other", 9, 1.0)
    ]
    weighting = named_weights({"web": 1})

    plan_df = plan_mix(
        create_df(spark, rows, SIZED_DOCUMENTS_SCHEMA),
        weighting,
        col("words"),
        col("worth"),
        1000,
    )

    counts_by_quality = Counter(
        row["worth"] for row in collect_rows(apply_mix(plan_df))
    )
    assert (
        counts_by_quality.total() == 1000
        and 3.2 < counts_by_quality[4.0] / counts_by_quality[1.0] < 4.7
    )


def test_oversized_budget_is_capped_at_three_epochs(spark):
    docs_df = create_df(
        spark,
        [(1, "a", 5, 1.0), (2, None, 7, 1.0), (3, "a", 0, 1.0)],
        SIZED_DOCUMENTS_SCHEMA,
    )

    mixed_df = apply_mix(
        plan_mix(docs_df, named_weights({None: 2}, 1), col("words"), budget=1e6)
    )

    assert collect_sorted_tuples(mixed_df, "doc_id", "epoch") == [
        (n, epoch) for n in (1, 2) for epoch in (1, 2, 3)
    ]


def test_word_count_covers_full_text(spark):
    docs_df = create_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS]))

    for text, (word_count, prose_share) in docs_df.select(
        "text", word_count_and_prose_share("text")
    ).collect():
        assert word_count == len(split_words(text)) and 0 <= prose_share <= 1


def test_empty_input_returns_no_rows(spark):
    plan_df = plan_mix(
        create_df(spark, [], SIZED_DOCUMENTS_SCHEMA), cyclic_weights([1]), col("words")
    )

    assert collect_rows(apply_mix(plan_df)) == []
