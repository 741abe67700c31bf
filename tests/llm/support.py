"""Small test corpora and brute-force reference implementations of the operators."""

import os
import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic edge cases for splitting, hashing and tokenization.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  \t\r\n\x0b\x0c",
        "\n",
        "a",
        "A",
        " a",
        "a ",
        "a  b",
        "1 2 3",
        "!?",
    ),
    "One two three four",
    "one TWO\tthree\nfour",
    "É é İ ß ǅ",
    "no\u00a0break \u00a0 here\u2003 \n and\u3000 there\u0085 x",
    "nul\0inside \0 \x1c \x7f text",
    "東京タワー に 行く 🙂🙂 \U0010ffff 𐍈",
    "▁ literal ▁▁mark▁ x",
    "<|endoftext|> and <s> or </s><unk> <0x41> x<|endoftext|>\ny",
    "it's they'll  we've\r\n\r\n   indented" + " " * 41 + "far \n",
]
LONG_TEXTS = [
    "x" * 300_000,
    " ".join(f"w{number % 50_021}" for number in range(250_000)),
]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id key digest node weight cell size tokens lines line position dropped label features "
    "N_LINKS component_id n_lines language count origin quality repeats epoch target document "
    "score payload serial first"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, num_partitions: int = 3
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        num_partitions
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing columns with nulls."""
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]), "*"
    )


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghij"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words: Sequence[str], num_edits: int) -> str:
    """Return ``words`` as text after random word substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = rng.choices(
            "pqr", k=rng.randint(0, 2)
        )
    return " ".join(words)


def generate_near_duplicate_corpus(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate a corpus of near-duplicates, exact duplicates and edge cases.

    The near-duplicates form one large cluster, many small ones and a chain of overlapping texts.
    """
    rng = random.Random(seed)
    large_cluster_words, chain_words, shared_prefix = (
        generate_words(rng, count) for count in (90, 400, 40)
    )
    texts = [
        apply_random_edits(rng, large_cluster_words, rng.randint(0, 5))
        for _ in range(150)
    ]
    for _ in range(25):
        words = generate_words(rng, rng.randint(6, 120))
        texts += [
            apply_random_edits(rng, words, rng.randint(0, 3))
            for _ in range(rng.randint(1, 4))
        ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)]
    texts += [
        " ".join(shared_prefix + generate_words(rng, rng.randint(0, 25)))
        for _ in range(60)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        *rows[:9],
        (None, texts[20]),
        (None, "a text without an id"),
        (3, texts[30]),
    ]


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def are_alike(one: set, other: set, percent: int = 75) -> bool:
    return bool(one) and 100 * len(one & other) >= percent * len(one | other)


def reference_connected_components(
    ids: Sequence, items: Sequence, are_linked: Callable
) -> list[tuple]:
    """Return each row's degree and the smallest non-null ID in its connected component."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if are_linked(items[i], items[j]):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    component_ids = (
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    )
    return list(zip(degrees, component_ids, strict=True))


def sha256_hex(text: str | None) -> str:
    return sha256((text or "").encode()).hexdigest()
