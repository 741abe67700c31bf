import random
import string
from collections import defaultdict

import pytest

from tallyhouse.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, get_physical_plan, collect_rows

LINES = [
    *(
        "All rights reserved",
        "  ALL RIGHTS RESERVED\t\r",
        "all rights  reserved",
        "",
        "Home",
    ),
    *(
        "123456789",
        " 123456789 ",
        "1234567890",
        "🙂" * 9,
        "🙂" * 10,
        "\u00a0all rights reserved",
    ),
    *("École Ouverte", "école ouverte", "École OUVERTE"),
]


def reference_dedup(rows: list, min_documents: int = 2) -> list[dict]:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)

    def should_keep(doc_id: int | None, key: str) -> bool:
        is_repeated = len(key) >= 10 and len(doc_ids_by_key[key]) >= min_documents
        return not is_repeated or doc_id == min(doc_ids_by_key[key] - {None})

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if should_keep(doc_id, normalize_line(line))
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        results.append(
            {"doc_id": doc_id, "text": text and "\n".join(retained_lines), **counts}
        )
    return results


@pytest.mark.parametrize("min_documents", [2, 3])
def test_line_deduplication_matches_brute_force(spark, min_documents):
    rng = random.Random(0)
    line_pool = LINES * 9 + [f"a line numbered {i}" for i in range(200)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(120)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -4))
    rows += [
        *rows[:6],
        (2, texts[50]),
        (None, texts[7]),
        *[(None, "only without an id")] * 2,
    ]

    result_df = drop_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows)), min_documents
    )

    expected = [row | {"lines": "mine"} for row in reference_dedup(rows, min_documents)]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert "Python" not in get_physical_plan(result_df)


def test_preserves_line_order_in_large_documents(spark):
    lines = [f"line number {i}" for i in range(200_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]

    result_df = drop_repeated_lines(create_documents_df(spark, rows))

    assert_same_rows(result_df.drop("lang", "source", "n_chars"), reference_dedup(rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_repeated_lines(create_documents_df(spark, []))) == []
