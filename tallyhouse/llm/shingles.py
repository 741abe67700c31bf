"""Compute 64-bit hashes of the words and word shingles in a batch of texts.

Words are delimited by the six ASCII whitespace characters, and only A-Z are lowercased.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    expand_ranges,
    reduce_runs,
    mix64,
)
from tallyhouse.llm.batches import utf8_bytes

DEFAULT_SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.75

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

Sizes = TypeVar("Sizes", Column, np.ndarray)


class JaccardThreshold:
    """A Jaccard similarity threshold, stored as the ratio ``part / whole`` for exact comparison."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a Jaccard threshold lies above 0 and up to 1, not at {threshold}"
            )
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def links(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return (self.part + self.whole) * overlap >= self.part * (size + other_size)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        data = texts.values
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(starts, stops, np.searchsorted(starts, texts.offsets))

    def hashes(self, texts: pa.Array) -> Ragged:
        """Hash each lowercased word, reading it in 8-byte blocks."""
        data = np.append(
            utf8_bytes(pc.ascii_lower(texts)).values, np.zeros(8, np.uint8)
        )
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        num_blocks = (self.stops - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, num_blocks) + 8 * expand_ranges(
            np.zeros_like(num_blocks), num_blocks
        )
        remaining_bytes = np.repeat(self.stops, num_blocks) - block_starts
        blocks = (
            uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        block_hashes = mix64(blocks ^ mix64(remaining_bytes.view(np.uint64)))
        return Ragged(
            reduce_runs(block_hashes, lengths_to_offsets(num_blocks)), self.offsets
        )


def window_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words. A shorter, non-empty row yields one window."""
    lengths = words.lengths
    starts = lengths_to_offsets(lengths + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[expand_ranges(starts[:-1], lengths)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes ^= padded[shift : shift + len(hashes)]
    num_windows = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    hashes = mix64(hashes[expand_ranges(starts[:-1], num_windows)])
    return Ragged(hashes.view(np.int64), lengths_to_offsets(num_windows))


def shingle_sets(texts: pa.Array, width: int = DEFAULT_SHINGLE_WIDTH) -> Ragged:
    """Return the distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    return window_hashes(Words.of(utf8_bytes(texts)).hashes(texts), width).distinct()
