"""Test token counts and SentencePiece IDs against the reference libraries."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.batches import slices_by_bytes
from tallyhouse.llm.prefix_table import PrefixTableEncoder
from tallyhouse.llm.sentence_pieces import SentencePieceCodec
from tallyhouse.llm.token_counts import count_tokens
from tests.llm.support import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_path(MODEL)))


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(tokenizer_path(MODEL), batch_bytes=20_000)


@pytest.fixture(scope="module")
def texts(library) -> list[str | None]:
    """Return edge-case texts plus random sequences of their characters and of vocabulary pieces."""
    rng = random.Random(0)
    characters = "".join(filter(None, EDGE_CASE_TEXTS))
    pieces = library.id_to_piece(list(range(len(library))))
    random_texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    random_texts += [
        "".join(rng.choices(pieces, k=9)).replace("▁", " ") for _ in range(1500)
    ]
    repetitive_texts = [
        f"x{pattern * count}y"
        for pattern in (" ", "=", "ab", "\n")
        for count in range(70)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *LONG_TEXTS,
        *random_texts,
        *repetitive_texts,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", MODEL])
def test_token_counts_match_full_text_encoding(spark, library, texts, name):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    counts_df = docs_df.select(
        "text", count_tokens("text", tokenizer_path(name), 20_000).alias("n")
    )

    rows = collect_rows(counts_df)

    full_texts = [row["text"] or "" for row in rows]
    if name == MODEL:
        expected = library.encode(full_texts)
    else:
        tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
        expected = tokenizer.encode_batch(full_texts, add_special_tokens=False)
    assert len(rows) == len(texts)
    assert [
        row for row, ids in zip(rows, expected, strict=True) if row["n"] != len(ids)
    ] == []


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["é" * 20, "x" * 60, "x" * 500, "", "x"])

    batch_sizes = [
        len(texts[batch_slice])
        for batch_slice in slices_by_bytes(texts, 100, bytes_per_row=0)
    ]

    assert batch_sizes == [2, 1, 2]


@pytest.mark.parametrize("seed", range(30))
def test_prefix_table_matches_reference_bpe_with_tied_scores(seed):
    rng = random.Random(seed)
    merged_pieces = {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)}
    vocab = dict(enumerate(["a", "b", *sorted(merged_pieces)]))
    scores = {piece: float(rng.randint(0, 5)) for piece in vocab.values()}
    words = sorted(
        "".join(rng.choices("aaabbb?", k=rng.randint(0, 24))) for _ in range(200)
    )

    def apply_bpe_merges(symbols: list[str]) -> list[str]:
        pairs = enumerate(
            left + right for left, right in zip(symbols, symbols[1:], strict=False)
        )
        candidates = [(-scores[pair], i, pair) for i, pair in pairs if pair in scores]
        if not candidates:
            return symbols
        _, i, pair = min(candidates)
        return apply_bpe_merges([*symbols[:i], pair, *symbols[i + 2 :]])

    encoded = PrefixTableEncoder(vocab, list(scores.values()), lambda _: [99]).encode(
        words
    )

    actual_pieces = [
        [vocab.get(token_id, "?") for token_id in ids]
        for ids in encoded.to_arrow().to_pylist()
    ]
    assert actual_pieces == [apply_bpe_merges(list(word)) for word in words]


def test_round_trip_matches_sentencepiece(spark, library, codec, texts):
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))

    rows = collect_rows(docs_df.select("text", codec.round_trip("text").alias("coded")))

    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row["text"] or "")
        assert row["coded"] == {
            "ids": ids,
            "decoded": library.decode(ids) if ids else "",
        }


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, codec):
    rng = random.Random(1)
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        *library.encode("𐍈\n"),
        *rng.sample(range(259), 9),
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randint(1, 7)) for _ in range(3000)]
    expected = dict(
        enumerate([*library.decode(id_sequences), "", "", "a", library.decode([0, 0])])
    )
    id_sequences += [None, [], [None, 264], [-1, 32_000]]

    ids_df = create_df(spark, enumerate(id_sequences), "n int, ids array<int>")

    assert dict(ids_df.select("n", codec.decode("ids")).collect()) == expected


def test_replaces_invalid_utf8_and_handles_empty_input(spark, codec):
    # Synthetic text that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    round_trip = codec.decode(codec.encode("text"))

    assert invalid_utf8_df.select(round_trip).first()[0] == "a\ufffdb"
    token_count = count_tokens("text", tokenizer_path(MODEL))
    assert (
        create_documents_df(spark, []).select(round_trip, token_count).collect() == []
    )
