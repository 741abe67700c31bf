"""Language-agnostic document statistics for distinguishing prose from menus, spam and noise."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tallyhouse.llm.arrays import Ragged, reduce_runs, run_offsets
from tallyhouse.llm.batches import map_texts, to_struct_array, utf8_bytes
from tallyhouse.llm.shingles import Words, window_hashes


def _byte_mask(byte_values: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Character class masks, indexed by a character's leading UTF-8 byte.
_CHARACTER_CLASSES = {
    "lower": _byte_mask(string.ascii_lowercase.encode()),
    "upper": _byte_mask(string.ascii_uppercase.encode()),
    "digit": _byte_mask(string.digits.encode()),
    "space": _byte_mask(string.whitespace.encode()),
    "stop": _byte_mask(b".!?"),
    "pause": _byte_mask(b",;:'\"()-"),
    "symbol": _byte_mask(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "non_ascii": _byte_mask(range(0xC0, 0x100)),
}
_CONTINUATION = _byte_mask(range(0x80, 0xC0))
_LETTER = (
    _CHARACTER_CLASSES["lower"]
    | _CHARACTER_CLASSES["upper"]
    | _CHARACTER_CLASSES["non_ascii"]
    | _CONTINUATION
)
_PROSE = (_LETTER & ~_CHARACTER_CLASSES["upper"]) | _byte_mask(b" \n.,")

_SHORT_WORD_BYTES = 3


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named character, word and line statistics per text. All are 0 for empty text."""
    data = utf8_bytes(texts)
    words = Words.of(data)
    hashes = words.hashes(texts)
    return (
        _character_statistics(data)
        | _word_statistics(data, words, hashes)
        | _line_statistics(data, words, hashes)
    )


def word_count_and_prose_share(text: Column | str) -> Column:
    """Return a struct of two inexpensive quality metrics, both 0 for null or empty text.

    ``words`` is the number of words delimited by ASCII whitespace. ``prose_share`` is the fraction
    of bytes typical of prose: lowercase letters, non-ASCII characters, spaces, newlines, full
    stops and commas.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        data = utf8_bytes(texts)
        prose_share = _mean(_PROSE[data.values], data.offsets)
        return to_struct_array(
            words=np.diff(Words.of(data).offsets), prose_share=prose_share
        )

    return map_texts(text, lambda: compute_metrics, "words bigint, prose_share double")


def _character_statistics(data: Ragged) -> dict[str, np.ndarray]:
    bins = np.repeat(np.arange(len(data)) << 8, data.lengths) + data.values
    byte_counts = np.bincount(bins, minlength=len(data) << 8).reshape(-1, 256)
    num_chars = byte_counts[:, ~_CONTINUATION].sum(axis=1)
    byte_probs = _ratio(byte_counts, data.lengths[:, None])
    return {
        "characters": num_chars,
        "byte_entropy": -(
            byte_probs * np.log2(np.where(byte_counts, byte_probs, 1))
        ).sum(axis=1),
        **{
            f"{name}_share": _ratio(byte_counts[:, mask].sum(axis=1), num_chars)
            for name, mask in _CHARACTER_CLASSES.items()
        },
    }


def _word_statistics(
    data: Ragged, words: Words, hashes: Ragged
) -> dict[str, np.ndarray]:
    lengths = words.stops - words.starts
    offsets = words.offsets
    first_bytes = data.values[words.starts]
    last_bytes = data.values[words.stops - 1]
    return {
        "words": hashes.lengths,
        "mean_word_bytes": _mean(lengths, offsets),
        "longest_word_bytes": reduce_runs(lengths, offsets, np.maximum),
        "short_word_share": _mean(lengths <= _SHORT_WORD_BYTES, offsets),
        "plain_word_share": _mean(_LETTER[first_bytes] & _LETTER[last_bytes], offsets),
        "capitalised_word_share": _mean(
            _CHARACTER_CLASSES["upper"][first_bytes], offsets
        ),
        **_repetition_statistics("word", hashes),
        **_repetition_statistics("word_triple", window_hashes(hashes, 3)),
    }


def _line_statistics(
    data: Ragged, words: Words, hashes: Ragged
) -> dict[str, np.ndarray]:
    """Compute statistics over non-blank lines."""
    line_starts = np.searchsorted(
        words.starts, np.flatnonzero(data.values == ord("\n"))
    )
    line_offsets = np.union1d(line_starts, words.offsets)
    lines = Ragged(
        reduce_runs(hashes.values, line_offsets),
        np.searchsorted(line_offsets, words.offsets),
    )
    has_terminal_punct = _CHARACTER_CLASSES["stop"][
        data.values[words.stops[line_offsets[1:] - 1] - 1]
    ]
    return {
        "lines": lines.lengths,
        "words_per_line": _ratio(hashes.lengths, lines.lengths),
        "finished_line_share": _mean(has_terminal_punct, lines.offsets),
        **_repetition_statistics("line", lines),
    }


def _repetition_statistics(unit: str, hashes: Ragged) -> dict[str, np.ndarray]:
    """Compute the fraction of duplicate units and the most common unit's relative frequency."""
    keys = np.sort(
        (hashes.owners << 40) + (hashes.values.view(np.int64) & (1 << 40) - 1)
    )
    runs = run_offsets(keys)
    counts = Ragged(np.diff(runs), np.searchsorted(runs, hashes.offsets))
    max_counts = reduce_runs(counts.values, counts.offsets, np.maximum)
    return {
        f"repeated_{unit}_share": _ratio(
            hashes.lengths - counts.lengths, hashes.lengths
        ),
        f"top_{unit}_share": _ratio(max_counts, hashes.lengths),
    }


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _ratio(reduce_runs(values, offsets), np.diff(offsets))


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
