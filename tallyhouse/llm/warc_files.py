"""Read and write web archive (WARC 1.1) files as DataFrames of records.

Reads and writes use Spark's text data source, which passes bytes through unchanged. Archives can
therefore be stored on any file system Spark supports, and task retries leave no orphaned files.
"""

import gzip
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.sources.files import Location

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"
HTTP_RESPONSE = "application/http; msgtype=response"
SUFFIX = ".warc.gz"
COMPRESSION_LEVEL = 3

# Maps each column to its WARC header field.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
# Fields that describe a record's layout in its source file and become stale when it is rewritten.
_LAYOUT_FIELDS = ("Content-Length", "WARC-Block-Digest", "WARC-Warcinfo-ID")
_KNOWN_FIELDS = {field.lower() for field in (*_FIELDS.values(), *_LAYOUT_FIELDS)}

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_FIELDS, pa.string())
    | {
        "page_id": pa.int64(),
        "other_fields": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.string()})
        ),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_RECORD_SEPARATOR = b"\r\n\r\nWARC/"
_RECORDS_PER_BATCH = 1024
_BYTES_PER_BATCH = 8 << 20
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    records: DataFrame, output_dir: str, compression_level: int = COMPRESSION_LEVEL
) -> None:
    """Write records matching ``RECORD_SCHEMA`` to a new directory, one archive per task.

    Each archive starts with a ``warcinfo`` record, and each record is a separate gzip member.
    Headers are regenerated with the length and digest of the written block. Null fields are
    omitted, and unprintable characters in the remaining fields are percent-encoded.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if first_row := next(rows, None):
            for batch in _batch_records(
                chain([_build_warcinfo(first_row), first_row], rows)
            ):
                gzip_members = [
                    _build_gzip_member(_serialise(row), compression_level)
                    for row in batch
                ]
                yield pa.record_batch({"value": pa.array(gzip_members, pa.binary())})

    compressed_records = records.select(*RECORD_SCHEMA.names).mapInArrow(
        compress_partition, "value binary"
    )
    compressed_records.select(col("value").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    output_location = Location(records.sparkSession, output_dir)
    part_files = [name for name in output_location.names() if name.endswith(".txt")]

    def rename_part_files(worker_index: int) -> None:
        for name in part_files[worker_index::_MAX_CONCURRENT_RENAMES]:
            (output_location / name).rename(name.removesuffix(".txt") + SUFFIX)

    run_in_parallel(
        records.sparkSession,
        rename_part_files,
        range(min(len(part_files), _MAX_CONCURRENT_RENAMES)),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``.warc.gz`` files under ``path`` into a DataFrame matching ``RECORD_SCHEMA``.

    Each archive is streamed by a single task and never fully loaded into memory. Response payload
    digests are recomputed from the data. Header fields without a dedicated column are collected in
    ``other_fields``, in order. A truncated or malformed archive raises an error.
    """
    chunks = spark.read.text(
        path,
        lineSep=_RECORD_SEPARATOR.decode(),
        pathGlobFilter=f"*{SUFFIX}",
        recursiveFileLookup=True,
    ).select("_metadata.file_path", col("value").cast("binary"))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, rows in groupby(_iter_rows(batches), itemgetter("file_path")):
            for batch in _batch_records(
                _parse_archive(file_path, map(itemgetter("value"), rows))
            ):
                yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)

    return chunks.mapInArrow(parse_partition, from_arrow_schema(RECORD_SCHEMA))


def _serialise(record: Mapping) -> bytes:
    block = (record.get("http_head") or b"") + (record["payload"] or b"")
    fields = [(field, record.get(column)) for column, field in _FIELDS.items()]
    fields += [
        (field["name"], field["value"]) for field in record.get("other_fields") or ()
    ]
    fields += [
        ("WARC-Block-Digest", _labelled_digest(block)),
        ("Content-Length", len(block)),
    ]
    lines = (
        _escape_unprintable(f"{name}: {value}")
        for name, value in fields
        if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _escape_unprintable(text: str) -> str:
    if text.isprintable():
        return text
    return "".join(char if char.isprintable() else quote(char) for char in text)


def _build_gzip_member(record: bytes, level: int) -> bytes:
    """Build a gzip member without its final zero byte, which the text writer adds as ``lineSep``.

    A member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended so that the output still ends in zero.
    """
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _build_warcinfo(first_record: Mapping) -> dict:
    uuid_name = f"{WARCINFO}:{first_record['record_id']}"
    return {
        "record_type": WARCINFO,
        "record_id": f"<{uuid5(NAMESPACE_URL, uuid_name).urn}>",
        "date": first_record["date"],
        "content_type": "application/warc-fields",
        "payload": b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n",
    }


def _parse_archive(file_path: str, chunks: Iterable[bytes]) -> Iterator[dict]:
    """Reassemble chunks into records by Content-Length, as payloads may contain the separator."""
    buffer = bytearray()
    for index, chunk in enumerate(chunks):
        buffer += _RECORD_SEPARATOR + chunk if index else chunk
        while True:
            while buffer.startswith(b"\r\n"):
                del buffer[:2]
            header_size = buffer.find(_BLANK_LINE)
            if header_size < 0:
                break
            fields, other_fields = _parse_header(
                file_path, buffer[:header_size].decode(errors="replace")
            )
            block_start = header_size + len(_BLANK_LINE)
            block_end = block_start + int(fields["content-length"])
            if block_end > len(buffer):
                break
            yield _parse_record(fields, bytes(buffer[block_start:block_end])) | {
                "other_fields": other_fields
            }
            del buffer[:block_end]
    if buffer:
        raise ValueError(f"{file_path} ends inside a record")


def _parse_header(
    file_path: str, header: str
) -> tuple[dict[str, str], list[tuple[str, str]]]:
    """Return all fields keyed by lowercase name, and the unknown fields in their original case."""
    version, *lines = header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    parts = (line.partition(":") for line in lines)
    pairs = [(field, value.strip(" \t")) for field, _, value in parts]
    fields = {field.lower(): value for field, value in pairs}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError(
            f"{file_path} holds a malformed record header: {header[:80]!r}"
        )
    return fields, [
        (field, value) for field, value in pairs if field.lower() not in _KNOWN_FIELDS
    ]


def _parse_record(fields: Mapping[str, str], block: bytes) -> dict:
    record = {column: fields.get(field.lower()) for column, field in _FIELDS.items()}
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    record["payload"] = block
    if (record["content_type"] or "").startswith("application/http"):
        http_header, blank_line, record["payload"] = block.partition(_BLANK_LINE)
        record["http_head"] = http_header + blank_line
    if record["record_type"] == RESPONSE:
        record["payload_digest"] = _labelled_digest(record["payload"])
    return record


def _labelled_digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            yield from batch.slice(start, _RECORDS_PER_BATCH).to_pylist()


def _batch_records(records: Iterable[Mapping]) -> Iterator[list[Mapping]]:
    """Yield batches of records, flushing when the record count or payload size limit is reached."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"] or b"")
        if len(batch) == _RECORDS_PER_BATCH or batch_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
