"""Encode text to SentencePiece BPE token IDs and decode token IDs back to text."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import Ragged, reduce_runs, slices_by_weight
from tallyhouse.llm.batches import (
    split_and_dictionary_encode,
    map_texts,
    to_struct_array,
    utf8_bytes,
)
from tallyhouse.llm.prefix_table import PrefixTableEncoder

BATCH_BYTES = 4 << 20
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_IDS_PER_BATCH = 1 << 20
_PROBE_PIECES = 2_000
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class SentencePieceCodec:
    """Column expressions for encoding and decoding that match the ``sentencepiece`` library.

    The library is only used to load the model and normalise text; token IDs are computed by
    :mod:`tallyhouse.llm.prefix_table`. Each result depends only on its own row and takes time
    linear in the row's length, even for text without spaces.

    Args:
        model_path: Path to a BPE model with byte fallback whose pieces do not cross word
            boundaries. The file is read on the driver and shipped with the job. Unsupported
            models raise ``ValueError``.
    """

    def __init__(self, model_path: str | Path, batch_bytes: int = BATCH_BYTES):
        self._content = Path(model_path).read_bytes()
        self._batch_bytes = batch_bytes
        if not PieceModel(self._content).is_supported():
            raise ValueError(
                f"{model_path} is not a BPE model of word pieces with byte fallback"
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token IDs without BOS or EOS. Null or empty text gives an empty array."""
        model_proto = self._content
        return map_texts(
            text,
            lambda: PieceModel(model_proto).encode,
            "array<int>",
            self._batch_bytes,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text, ignoring nulls and treating out-of-range IDs as unknown."""
        model_proto = self._content

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = PieceModel(model_proto)
            for batch in batches:
                for row_slice in slices_by_weight(
                    batch.value_lengths().to_numpy(), _IDS_PER_BATCH
                ):
                    yield model.decode(batch[row_slice])

        return decode_batches(coalesce(array_compact(ids), array()))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        model_proto = self._content
        schema = "ids array<int>, decoded string"
        return map_texts(
            text, lambda: PieceModel(model_proto).round_trip, schema, self._batch_bytes
        )


class PieceModel:
    """Per-task lookup tables for encoding and decoding batches with a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(len(processor)))
        self._is_control = np.array(processor.is_control(ids))
        self._pieces = {}
        self._byte_ids = {}
        surfaces = []
        is_special = (self._is_control | processor.is_unknown(ids)).tolist()
        for token_id, piece, is_byte in zip(
            ids, processor.id_to_piece(ids), processor.is_byte(ids)
        ):
            if is_byte:
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = token_id
            elif is_special[token_id]:
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._pieces[token_id] = piece
        byte_fallback = partial(_spell, self._byte_ids)
        self._encoder = PrefixTableEncoder(
            self._pieces, processor.get_score(ids), byte_fallback
        )

        # Each piece also has a start-of-text surface form, with the dummy prefix space removed.
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if adds_dummy_prefix and token_id in self._pieces
                else surface
            )
            for token_id, surface in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

    def is_supported(self) -> bool:
        pieces = list(self._pieces.values())
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        if (
            len(self._byte_ids) < 256
            or spans_words
            or not set("".join(pieces)) <= set(pieces)
        ):
            return False
        # Encode concatenated pieces to detect unigram models and user-defined symbols.
        step = len(pieces) // _PROBE_PIECES + 1
        probe_texts = ["".join(pieces[:_PROBE_PIECES]), "".join(pieces[::step])]
        return self.encode(pa.array(probe_texts)).to_pylist() == self._library.encode(
            probe_texts
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts before each word's leading spaces and encode each distinct word once."""
        normalised = pa.array(
            map(self._library.normalize, texts.to_pylist()), pa.large_string()
        )
        data = utf8_bytes(normalised)
        words, word_indices = split_and_dictionary_encode(
            data, _word_starts(data.values)
        )
        order = pc.sort_indices(words).to_numpy()
        encoded = self._encoder.encode(words.take(order).to_pylist()).to_arrow()
        word_tokens = encoded.take(np.argsort(order)[word_indices.values])
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_indices.offsets), word_tokens.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        rows = Ragged.from_arrow(id_lists)
        vocab_size = len(self._is_control)
        is_known = (rows.values >= 0) & (rows.values < vocab_size)
        surface_ids = np.where(is_known, rows.values, self._library.unk_id())

        is_control = Ragged(self._is_control[surface_ids], rows.offsets)
        text_starts = rows.offsets[:-1].copy()
        rows_with_control = np.flatnonzero(reduce_runs(is_control.values, rows.offsets))
        for row in rows_with_control:
            text_starts[row] += is_control.row(row).argmin()
        surface_ids[text_starts[rows.lengths > 0]] += vocab_size

        surfaces = Ragged(self._surfaces.take(surface_ids), rows.offsets).to_arrow()
        texts = list(map(_decode_utf8, pc.binary_join(surfaces, b"").to_pylist()))
        for row in rows_with_control:
            # Control tokens produce no output, but a UTF-8 sequence must not span one.
            runs = groupby(surfaces[row].as_py(), key=bool)
            texts[row] = "".join(_decode_utf8(b"".join(run)) for _, run in runs)
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))


def _spell(byte_ids: dict[int, int], character: str) -> list[int]:
    return [byte_ids[byte] for byte in character.encode()]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each run of ``SPACE_MARK`` characters."""
    first, second, third = SPACE_MARK.encode()
    mark_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return mark_offsets[np.diff(mark_offsets, prepend=-4) > 3]


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
