"""Count tokens exactly as the tokenizer library does, without transferring token IDs to Spark."""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import Ragged, reduce_runs
from tallyhouse.llm.batches import (
    split_and_dictionary_encode,
    map_texts,
    slices_by_bytes,
    utf8_bytes,
)

BATCH_BYTES = 16 << 20

_BYTES_PER_CALL = 1 << 18

# Non-ASCII characters that some tokenizers treat as whitespace.
_UNICODE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "\N{ZERO WIDTH SPACE}",
    "\N{LOWER ONE EIGHTH BLOCK}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]

# Sample texts used to detect whether splitting on whitespace changes a tokenizer's output.
_PROBE_TEXTS = (
    "It's a test, isn't it?\nYes: 12 345 (or 6.78) don't  differ.\n\n  Next\t line \n",
    " a b  c   d    e ",
    "naïve café, 東京 タワー 🙂 ok.\n.\r\n- x\n\ny !\n",
)


@dataclass(frozen=True)
class SplitBoundary:
    """A rule that splits text before any of the given ASCII delimiters when it follows a word.

    If ``is_implied``, the tokenizer adds a prefix space to each input, so the delimiter is dropped.
    """

    characters: bytes
    is_implied: bool = False

    def cut(self, texts: Ragged) -> tuple[pa.Array, Ragged]:
        data = texts.values
        is_split = np.zeros(len(data) + 1, bool)
        for delimiter in self.characters:
            is_split[1:-1] |= (data[1:] == delimiter) & (data[:-1] > 0x20)
        is_split[texts.offsets] = is_split[texts.offsets - 1] = False
        splits = np.flatnonzero(is_split)
        splits = splits[~_follows_unicode_space(data, splits)]
        if self.is_implied:
            offsets = texts.offsets - np.searchsorted(splits, texts.offsets)
            texts = Ragged(np.delete(data, splits), offsets)
            splits = splits - np.arange(len(splits))
        return split_and_dictionary_encode(texts, splits)


_BOUNDARIES = (
    SplitBoundary(b" \n"),
    SplitBoundary(b" "),
    SplitBoundary(b" ", is_implied=True),
    SplitBoundary(b""),
)


def count_tokens(
    text: Column | str, tokenizer_path: str | Path, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the number of tokens in each text, or 0 for null or empty text.

    No special tokens are added, and truncation and padding are disabled. Special tokens within the
    text get the library's default handling. Each count depends only on its own row, so duplicate
    rows get the same count.

    Texts are processed in batches of about ``batch_bytes`` and split at boundaries no token can
    cross. Each distinct segment is encoded once per batch, so the full token sequence of a long
    text is never materialized.

    Args:
        tokenizer_path: Path to a ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file.
            The file is read on the driver and shipped with the job.
    """
    path = Path(tokenizer_path)
    backends = {".json": _TokenizersBackend, ".model": _SentencePieceBackend}
    if path.suffix not in backends:
        raise ValueError(f"expected a .json or .model tokenizer, not {path.name}")
    load_backend = partial(backends[path.suffix], path.read_bytes())
    boundary = _find_safe_boundary(load_backend())

    def create_counter() -> Callable[[pa.Array], pa.Array]:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        backend = load_backend()
        return lambda texts: pa.array(_count_batch_tokens(backend, boundary, texts))

    return map_texts(text, create_counter, "bigint", batch_bytes)


class _TokenizersBackend:
    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def vocabulary(self) -> list[str]:
        id_lists = [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        return self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)

    def special_strings(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]


class _SentencePieceBackend:
    def __init__(self, model_proto: bytes):
        self._processor = SentencePieceProcessor(model_proto=model_proto)

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts, num_threads=1)))

    def vocabulary(self) -> list[str]:
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return [piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for piece in pieces]

    def special_strings(self) -> list[str]:
        return []


def _find_safe_boundary(
    backend: _TokenizersBackend | _SentencePieceBackend,
) -> SplitBoundary:
    """Return the finest boundary that preserves token counts, falling back to no splitting.

    Candidates are validated against all tokens with non-leading whitespace, special tokens
    surrounded by whitespace, and texts that cover pre-tokenizer edge cases.
    """
    spanning_tokens = [
        token for token in backend.vocabulary() if re.search(r"\S\s", token)
    ]
    special_token_texts = [
        f"a {token} b {token}\nc" for token in backend.special_strings()
    ]
    probe_texts = [
        *_PROBE_TEXTS,
        *(f"{token} a" for token in spanning_tokens),
        *special_token_texts,
    ]
    expected = backend.lengths(probe_texts)
    return next(
        boundary
        for boundary in _BOUNDARIES
        if _count_batch_tokens(backend, boundary, pa.array(probe_texts)).tolist()
        == expected
    )


def _count_batch_tokens(
    backend: _TokenizersBackend | _SentencePieceBackend,
    boundary: SplitBoundary,
    texts: pa.Array,
) -> np.ndarray:
    segments, segment_indices = boundary.cut(utf8_bytes(texts))
    token_counts = np.zeros(len(segments), np.int64)
    for segment_slice in slices_by_bytes(segments, _BYTES_PER_CALL):
        token_counts[segment_slice] = backend.lengths(
            segments[segment_slice].to_pylist()
        )
    return reduce_runs(token_counts[segment_indices.values], segment_indices.offsets)


def _follows_unicode_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    follows_space = np.zeros(len(positions), bool)
    multibyte_idx = np.flatnonzero(data[positions - 1] >= 0x80)
    encoded_spaces = [
        int.from_bytes(space.encode(), "big") for space in _UNICODE_SPACES
    ]
    preceding_bytes = np.zeros(len(multibyte_idx), np.int64)
    for lookback in (1, 2, 3):
        preceding_bytes += data[positions[multibyte_idx] - lookback].astype(
            np.int64
        ) << 8 * (lookback - 1)
        follows_space[multibyte_idx] |= np.isin(
            preceding_bytes, encoded_spaces, kind="sort"
        )
    return follows_space
