"""Reduce each document to the shingles it shares with other documents, ordered rarest first.

Most shingles in a corpus occur once and cannot contribute to any overlap. Identifying them requires
exact document frequencies, computed in three steps on packed arrays instead of one row per shingle:

1. Each *chunk* (a few megabytes of text) hash-partitions its distinct shingles into *buckets*.
   Each shingle carries a 16-bit *mark*: the document's index within the chunk if only one contains
   it, or the negated document count otherwise. With this pre-aggregation, even a shingle that
   occurs in every document is sent to its bucket only once per chunk.
2. Each bucket sums the counts and returns a *token* for every shared shingle to the source chunks.
   Tokens sort by the integer log2 of the shingle's document frequency, then by its hash.
3. Each chunk maps the tokens back to its documents, using the document metadata (``roster``) that
   it passed through the shuffle.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import Ragged, reduce_runs, run_offsets, mix64
from tallyhouse.llm.batches import slices_by_bytes, sanitize_text, to_struct_array
from tallyhouse.llm.shingles import shingle_sets

CHUNK_BYTES = 8 << 20

# A token packs the shingle's frequency class, bucket and index within that bucket.
CLASS_SHIFT = 56
_BUCKET_SHIFT = 28

# This per-row overhead caps the number of documents in a chunk so that marks fit in an int16.
_BYTES_PER_ROW = CHUNK_BYTES // np.iinfo(np.int16).max + 1

_DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "digest": pa.struct({"high": pa.int64(), "low": pa.int64()}),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.binary(),
        "shingles": pa.list_(pa.int64()),
        "marks": pa.list_(pa.int16()),
        "roster": pa.list_(_DOCUMENT_TYPE),
    }
)
_RESULT_SCHEMA = pa.schema([*_DOCUMENT_TYPE, ("tokens", pa.list_(pa.int64()))])


def find_shared_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Summarise the shingle set of each (``doc_id``, ``text_hash``, ``text``) row.

    The text is replaced by the set's ``size``, a ``digest`` that is identical for equal sets, and
    the sorted ``tokens`` of the shingles that also occur in other rows.
    """
    (text_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    docs = docs.select("doc_id", "text_hash", sanitize_text("text").alias("text"))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max((text_bytes or 0) // CHUNK_BYTES, num_partitions)
    # Sort so that a retried task produces the same chunks regardless of input row order.
    partial_counts = docs.sortWithinPartitions("text_hash", "doc_id").mapInArrow(
        partial(_count_shingles_by_chunk, width=width, buckets=num_buckets),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )
    responses = partial_counts.groupBy("bucket").applyInArrow(
        _reduce_bucket, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return responses.groupBy("chunk").applyInArrow(
        _assemble_document_sets, from_arrow_schema(_RESULT_SCHEMA)
    )


def _count_shingles_by_chunk(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    chunk_counter = count()
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], CHUNK_BYTES, _BYTES_PER_ROW):
            docs = batch[row_slice]
            chunk_position = [TaskContext.get().partitionId(), next(chunk_counter)]
            chunk_id = blake2b(
                np.append(chunk_position, docs["text_hash"]).tobytes(), digest_size=12
            ).digest()
            yield from _count_chunk_shingles(chunk_id, docs, width, buckets)


def _count_chunk_shingles(
    chunk_id: bytes, docs: pa.RecordBatch, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    sets = shingle_sets(docs["text"], width)
    order = np.argsort(sets.values)
    shingles = sets.values[order]
    doc_indices = sets.owners.astype(np.int16)[order]
    runs = run_offsets(shingles)
    shingles = shingles[runs[:-1]]
    counts = np.diff(runs)
    marks = np.where(counts == 1, doc_indices[runs[:-1]], -counts.astype(np.int16))

    bucket_ids = ((shingles >> 32) + (1 << 31)) * buckets >> 32
    bucket_offsets = run_offsets(bucket_ids)
    yield _build_messages(
        bucket=bucket_ids[bucket_offsets[:-1]],
        chunk=pa.repeat(chunk_id, len(bucket_offsets) - 1),
        shingles=Ragged(shingles, bucket_offsets).to_arrow(),
        marks=Ragged(marks, bucket_offsets).to_arrow(),
    )

    digests = to_struct_array(
        high=reduce_runs(sets.values, sets.offsets),
        low=reduce_runs(
            mix64(sets.values.view(np.uint64)).view(np.int64), sets.offsets
        ),
    )
    doc_metadata = to_struct_array(
        doc_id=docs["doc_id"],
        text_hash=docs["text_hash"],
        size=sets.lengths,
        digest=digests,
    )
    # Route the metadata through a negative (pass-through) bucket. Its marks are the document
    # indices for shingles that occur in more than one document of the chunk.
    yield _build_messages(
        bucket=[-1 - int.from_bytes(chunk_id[:7], "big")],
        chunk=[chunk_id],
        marks=[doc_indices[np.repeat(counts > 1, counts)]],
        roster=pa.ListArray.from_arrays([0, len(doc_metadata)], doc_metadata),
    )


def _reduce_bucket(messages: pa.Table) -> pa.Table:
    bucket = messages["bucket"][0].as_py()
    if bucket < 0:
        return messages
    shingles = _get_ragged_column(messages, "shingles")
    marks = _get_ragged_column(messages, "marks")
    _, shingle_indices = np.unique(shingles.values, return_inverse=True)
    doc_freqs = np.bincount(shingle_indices, np.maximum(-marks.values, 1))[
        shingle_indices
    ]
    is_shared = doc_freqs > 1
    freq_classes = np.log2(doc_freqs[is_shared]).astype(np.int64)
    tokens = (
        (freq_classes << CLASS_SHIFT)
        + (bucket << _BUCKET_SHIFT)
        + shingle_indices[is_shared]
    )
    marks = marks.keep(is_shared)
    responses = _build_messages(
        bucket=messages["bucket"].combine_chunks(),
        chunk=messages["chunk"].combine_chunks(),
        shingles=Ragged(tokens, marks.offsets).to_arrow(),
        marks=marks.to_arrow(),
    )
    return pa.table(responses.filter(marks.lengths > 0))


def _assemble_document_sets(messages: pa.Table) -> pa.Table:
    messages = messages.sort_by("bucket")
    doc_metadata = messages["roster"][0].values
    if doc_metadata is None:
        raise RuntimeError(
            "a task read other documents when it was run again; write them first"
        )
    responses = messages.slice(1)
    tokens = _get_ragged_column(responses, "shingles").values
    marks = _get_ragged_column(responses, "marks").values
    counts = np.maximum(-marks, 1)
    tokens = np.repeat(tokens, counts)
    doc_indices = np.repeat(marks, counts)
    doc_indices[doc_indices < 0] = messages["marks"][0].values.to_numpy()
    sets = Ragged.from_owners(tokens, doc_indices, len(doc_metadata)).distinct()
    return pa.table([*doc_metadata.flatten(), sets.to_arrow()], schema=_RESULT_SCHEMA)


def _build_messages(**columns: object) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["bucket"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.record_batch({**null_columns, **columns}, schema=_MESSAGE_SCHEMA)


def _get_ragged_column(messages: pa.Table, name: str) -> Ragged:
    return Ragged.from_arrow(messages[name].combine_chunks())
