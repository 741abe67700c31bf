"""NumPy utilities for vectorised operations on batches of rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

POSITIONS_PER_BATCH = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with SplitMix64, a bijection where each input bit affects all output bits."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def reduce_runs(
    values: np.ndarray, offsets: np.ndarray, operation: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run of ``values`` with ``operation`` (sum by default). Empty runs give 0."""
    result = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    result[is_nonempty] = operation.reduceat(
        values, offsets[:-1][is_nonempty], dtype=result.dtype
    )
    return result


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``. An oversized item gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_range_batches(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the given ranges, yielding ``(range_ids, positions)`` in batches of bounded size."""
    for batch_slice in slices_by_weight(lengths, POSITIONS_PER_BATCH):
        range_ids = np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), lengths[batch_slice]
        )
        yield range_ids, expand_ranges(starts[batch_slice], lengths[batch_slice])


def find(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_keys[:-1], queries)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component (edges are undirected)."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        values = list_array.flatten().to_numpy(zero_copy_only=False)
        return cls(values, lengths_to_offsets(list_array.value_lengths().to_numpy()))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> "Ragged":
        """Group values by row index into ``num_rows`` rows, preserving order within each row."""
        lengths = np.bincount(row_indices, minlength=num_rows)
        return cls(
            values[np.argsort(row_indices, kind="stable")], lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[expand_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        return Ragged(
            self.values[mask], lengths_to_offsets(reduce_runs(mask, self.offsets))
        )

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for index in np.flatnonzero(self.lengths > 1):
            sorted_rows.row(index).sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.keep(is_first[:-1])
