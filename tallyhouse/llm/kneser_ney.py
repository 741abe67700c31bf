"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    find,
    lengths_to_offsets,
    reduce_runs,
)

ALPHABET_SIZE = sys.maxunicode + 1

_START, _GAP = 1, ord(" ")


@dataclass(frozen=True)
class CharacterGrams:
    """Dictionary-encoded character n-grams for a batch of texts.

    ``distinct`` holds the unique n-grams, and ``per_text`` holds each text's indices into them.

    Letters are lowercased and combining marks are preserved. After a letter, each run of other
    characters, or the end of the text, becomes a single separator. One n-gram ends at each symbol.
    """

    distinct: np.ndarray
    per_text: Ragged
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "CharacterGrams":
        symbols, has_letter = _extract_symbols(texts)
        starts = np.repeat(symbols.offsets[:-1], order - 1)
        padded = np.append(
            np.insert(symbols.values, starts, _START), np.zeros(order, np.uint32)
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, order)
        positions = np.flatnonzero(windows[:, -1] > _START)
        encoded = pa.array(gram_hashes(windows)[positions]).dictionary_encode()
        gram_ids = encoded.indices.to_numpy().astype(np.int64)
        position_by_id = np.empty(len(encoded.dictionary), np.int64)
        position_by_id[gram_ids] = positions
        return cls(
            windows[position_by_id], Ragged(gram_ids, symbols.offsets), has_letter
        )


@dataclass(frozen=True)
class HashTable:
    """Lookup table keyed by sorted hashes. An extra final value is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find(self.keys, hashes)]


@dataclass(frozen=True)
class CharacterModel:
    """``p(symbol | context) = masses[n-gram] + backoffs[context] * p(symbol | shorter context)``.

    Both fields hold one table per n-gram order, starting at 1. The base case is a uniform
    distribution over all code points.
    """

    masses: Sequence[HashTable]
    backoffs: Sequence[HashTable]

    @classmethod
    def estimate(cls, grams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from distinct highest-order n-grams (one per row) and their counts."""
        masses, backoffs = [], []
        while grams.shape[1]:
            n1 = np.count_nonzero(counts == 1) + 1
            n2 = np.count_nonzero(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            context_keys, context_ids = np.unique(
                gram_hashes(grams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            mass = (counts - discount) / totals[context_ids]
            backoff = discount * np.bincount(context_ids) / totals
            masses.insert(0, _build_hash_table(gram_hashes(grams), mass, default=0))
            backoffs.insert(0, _build_hash_table(context_keys, backoff, default=1))
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            suffix_hashes = gram_hashes(grams[:, 1:])
            _, first_indices, counts = np.unique(
                suffix_hashes, return_index=True, return_counts=True
            )
            grams = grams[first_indices, 1:]
        return cls(masses, backoffs)


def probabilities(models: Sequence[CharacterModel], grams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context, under each model."""
    probs = np.full((len(models), len(grams)), 1 / ALPHABET_SIZE)
    for level in range(grams.shape[1]):
        suffixes = grams[:, -level - 1 :]
        gram_keys, gram_ids = np.unique(gram_hashes(suffixes), return_inverse=True)
        context_keys, context_ids = np.unique(
            gram_hashes(suffixes[:, :-1]), return_inverse=True
        )
        for model_probs, model in zip(probs, models, strict=True):
            model_probs *= model.backoffs[level].get(context_keys)[context_ids]
            model_probs += model.masses[level].get(gram_keys)[gram_ids]
    return probs


def cross_entropies(
    models: Sequence[CharacterModel], grams: CharacterGrams
) -> np.ndarray:
    """Return cross-entropy in bits per symbol by text and model; 0 for a text without symbols."""
    text_grams = grams.per_text
    bits = np.zeros((len(text_grams), len(models)))
    for model_index, neg_log_probs in enumerate(
        -np.log2(probabilities(models, grams.distinct))
    ):
        bits[:, model_index] = reduce_runs(
            neg_log_probs[text_grams.values], text_grams.offsets
        )
    return bits / np.maximum(text_grams.lengths, 1)[:, None]


def _extract_symbols(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    strings = texts.to_pylist()
    codes = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in strings])
    code_counts = np.bincount(codes)
    symbol_by_code = np.full(len(code_counts), _GAP, np.uint32)
    is_letter = np.zeros(len(code_counts), bool)
    for code in np.flatnonzero(code_counts).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            symbol_by_code[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    symbols = symbol_by_code[codes]
    in_word = symbols != _GAP
    has_letter = np.logical_or.reduceat(is_letter[codes], offsets[:-1])
    return Ragged(symbols, offsets).keep(in_word | np.roll(in_word, 1)), has_letter


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return hashes


def _build_hash_table(
    keys: np.ndarray, values: np.ndarray, default: float
) -> HashTable:
    sort_order = np.argsort(keys)
    return HashTable(
        keys[sort_order], np.append(values[sort_order], default).astype(np.float32)
    )
