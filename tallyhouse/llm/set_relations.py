"""Index-level and answer-level skipping for the Jaccard similarity join, based on set relations.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", 2017.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    Ragged,
    find,
    reduce_runs,
    run_offsets,
    iter_range_batches,
)
from tallyhouse.llm.shingles import JaccardThreshold

_MAX_SET_SIZE = (1 << 31) - 1
_COMMON_VALUE_FREQUENCY = 48


class Entries(NamedTuple):
    """Inverted index entries for the prefix tokens of a collection of sets.

    A token's position is encoded as ``reach``: the maximum size of a set that could still match
    the ``holder`` set if this were their first common token. It decreases with position.
    """

    token: np.ndarray
    holder: np.ndarray
    size: np.ndarray
    reach: np.ndarray

    def take(self, rows: np.ndarray) -> "Entries":
        return Entries(*(column[rows] for column in self))


def probe_index(
    indexed: Entries, probes: Entries
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe set, indexed set) candidate pairs that pass the position filter.

    The indexed set is never larger than the probe set. Each posting list has one block per set
    size, sorted by position. Once an entry's ``reach`` is below the probe's size, the same holds
    for all later entries in the block, so they are skipped.
    """
    index = indexed.take(indexed.reach >= indexed.size)
    index = index.take(np.lexsort((-index.reach, index.size, index.token)))
    distinct_tokens = index.token[run_offsets(index.token)[:-1]]
    blocks = Ragged(index.reach, run_offsets(index.token, index.size))
    block_starts = blocks.offsets[:-1]
    block_keys = (find(distinct_tokens, index.token[block_starts]) << 32) + index.size[
        block_starts
    ]
    entry_keys = (blocks.owners << 32) - np.minimum(index.reach, _MAX_SET_SIZE)

    token_keys = find(distinct_tokens, probes.token) << 32
    first_block = np.searchsorted(block_keys, token_keys)
    end_block = np.searchsorted(
        block_keys, token_keys + np.minimum(probes.size, probes.reach), "right"
    )
    for probe, block in iter_range_batches(first_block, end_block - first_block):
        skip_from = np.searchsorted(
            entry_keys, (block << 32) - probes.size[probe], "right"
        )
        for range_idx, entry in iter_range_batches(
            block_starts[block], skip_from - block_starts[block]
        ):
            yield probes.holder[probe[range_idx]], index.holder[entry]


def derive_links(
    left: Ragged,
    left_sizes: np.ndarray,
    right: Ragged,
    right_sizes: np.ndarray,
    jaccard: JaccardThreshold,
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) set pairs that meet the threshold.

    Each set is given as its sorted shared tokens. Overlaps are computed directly only for a pivot
    P, then derived for any set A using ``|A & B| = |P & B| - |P - A| + |(A ^ P) & (B ^ P)|``.
    For sets similar to P, the last term involves few tokens, and it is only computed where it
    can change the result.
    """
    pivot = _pivot(left, right)
    left_deltas = _PivotDeltas(left, pivot)
    right_deltas = _PivotDeltas(right, pivot)
    sizes = left_sizes[:, None], right_sizes
    overlap = right_deltas.common - (len(pivot) - left_deltas.common)[:, None]
    upper_bound = overlap + np.minimum.outer(
        left_deltas.differing, right_deltas.differing
    )
    is_undecided = jaccard.links(upper_bound, *sizes) & ~jaccard.links(overlap, *sizes)
    rows = np.flatnonzero(is_undecided.any(1))
    columns = np.flatnonzero(is_undecided.any(0))
    if len(rows):
        overlap[np.ix_(rows, columns)] += count_overlaps(
            left_deltas.tokens(rows), right_deltas.tokens(columns)
        )
    return jaccard.links(overlap, *sizes)


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of every (left, right) pair of sets.

    Rare values are counted with an inverted index, and common values by matrix multiplication.
    """
    order = np.argsort(right.values)
    sorted_values = right.values[order]
    right_rows = right.owners[order]
    left_rows = left.owners
    starts = np.searchsorted(sorted_values, left.values)
    lengths = np.searchsorted(sorted_values, left.values, "right") - starts

    is_common = lengths >= _COMMON_VALUE_FREQUENCY
    posting_starts, first_idx, columns = np.unique(
        starts[is_common], return_index=True, return_inverse=True
    )
    in_left, in_right = (
        np.zeros((len(side), len(posting_starts)), np.float32) for side in (left, right)
    )
    in_left[left_rows[is_common], columns] = 1
    for column, entry in iter_range_batches(
        posting_starts, lengths[is_common][first_idx]
    ):
        in_right[right_rows[entry], column] = 1
    counts = (in_left @ in_right.T).astype(np.int64)

    for value_idx, entry in iter_range_batches(starts, np.where(is_common, 0, lengths)):
        np.add.at(
            counts.reshape(-1), left_rows[value_idx] * len(right) + right_rows[entry], 1
        )
    return counts


def _pivot(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the largest set that is at most twice the mean size.

    Among near-duplicates, this is expected to be the one closest to the original.
    """
    lengths = np.append(left.lengths, right.lengths)
    pivot_idx = np.argmax(np.where(lengths <= 2 * lengths.mean(), lengths, -1))
    return (
        left.row(pivot_idx)
        if pivot_idx < len(left)
        else right.row(pivot_idx - len(left))
    )


class _PivotDeltas:
    """Symmetric differences between each input set and a pivot set."""

    def __init__(self, sets: Ragged, pivot: np.ndarray):
        self._sets, self._pivot = sets, pivot
        self._places = Ragged(find(pivot, sets.values), sets.offsets)
        self.common = reduce_runs(self._places.values >= 0, sets.offsets)
        self.differing = sets.lengths + len(pivot) - 2 * self.common

    def tokens(self, rows: np.ndarray) -> Ragged:
        """Return the symmetric difference between each selected set and the pivot."""
        sets = self._sets.take(rows)
        pivot_positions = self._places.take(rows).values
        token_rows = sets.owners
        is_added = pivot_positions < 0
        is_missing = np.ones((len(rows), len(self._pivot)), bool)
        is_missing[token_rows[~is_added], pivot_positions[~is_added]] = False
        missing_rows, missing_positions = np.nonzero(is_missing)
        tokens = np.append(sets.values[is_added], self._pivot[missing_positions])
        return Ragged.from_owners(
            tokens, np.append(token_rows[is_added], missing_rows), len(rows)
        )
