"""Apply vectorised Python functions to a text column in batches of roughly equal byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tallyhouse.llm.arrays import Ragged, slices_by_weight

BATCH_BYTES = 1 << 20

BatchFunction = Callable[[pa.Array], pa.Array]


def sanitize_text(text_col: Column | str) -> Column:
    """Return valid UTF-8, replacing nulls with empty strings and invalid sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def map_texts(
    text_col: Column | str,
    make_batch_fn: Callable[[], BatchFunction],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a batch function to the output of :func:`sanitize_text`, returning one result per row.

    Each task calls ``make_batch_fn`` once to create the function. Its memory usage scales with the
    larger of ``batch_bytes`` and the longest text, rather than with the row count.
    """

    @arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for batch_slice in slices_by_bytes(batch, batch_bytes):
                yield batch_fn(batch[batch_slice])
            # Workers are reused, so memory retained by Arrow would accumulate across operators.
            pa.default_memory_pool().release_unused()

    return map_texts_udf(sanitize_text(text_col))


def slices_by_bytes(
    texts: pa.Array, max_bytes: int, bytes_per_row: int = 64
) -> Iterator[slice]:
    """Return slices of at most ``max_bytes``, including ``bytes_per_row`` of overhead per text."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + np.int64(bytes_per_row), max_bytes
    )


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def split_and_dictionary_encode(
    texts: Ragged, split_offsets: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Split texts at the given byte offsets; return the distinct tokens and each text's token IDs."""
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[split_offsets] = is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(texts.values)
    tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ).dictionary_encode()
    token_ids = Ragged(
        tokens.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )
    return tokens.dictionary, token_ids


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
