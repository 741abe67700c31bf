import gzip
import zlib
from base64 import b32encode
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm.warc import (
    deduplicate_archives,
    deduplicate_records,
    resolve_revisits,
    build_response_records,
)
from tallyhouse.llm.warc_files import read_archives, write_archives
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.tables import collect_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)

# Synthetic pages with WARC syntax embedded in their content and URLs.
EMBEDDED_WARC_TEXT = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\nWARC/"
)
ROWS = [
    *(
        (page_id, f"https://example.org/{page_id}", "<p>hot</p>")
        for page_id in range(100, 400)
    ),
    *[(1, "https://example.org/twice", "é\0🙂")] * 3,
    (None, "https://example.org/unnamed", "é\0🙂"),
    (2, None, None),
    (3, "https://example.org/\r\nWARC-Type: revisit", ""),
    (4, "", EMBEDDED_WARC_TEXT),
    (-5, "https://example.org/é", EMBEDDED_WARC_TEXT),
    (6, "https://example.org/a", "ends with a break\r\n"),
    (6, "https://example.org/b", "\r\n\r"),
    (7, "https://example.org/long", "long " * 4_000_000),
]


def read_gzip_members(archive_dir: Path) -> list[bytes]:
    """Return the decompressed content of every non-empty gzip member in each archive."""
    members = []
    for archive in archive_dir.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return [member for member in members if member]


def warc_digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("crawl") / "archives"
    records_df = build_response_records(
        with_conflicting_columns(create_df(spark, ROWS, PAGES_SCHEMA)), CAPTURE_TIME
    )
    write_archives(deduplicate_records(records_df), str(path))
    return path


def test_archives_contain_one_well_formed_record_per_gzip_member(folder):
    headers = []
    for member in read_gzip_members(folder):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Block-Digest"] == warc_digest(body[:-4])
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        headers.append(fields)

    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    type_counts = Counter(fields["WARC-Type"] for fields in headers)
    assert (len(headers_by_id), type_counts["response"], type_counts["revisit"]) == (
        len(headers),
        7,
        len(ROWS) - 7,
    )
    for revisit in (fields for fields in headers if fields["WARC-Type"] == "revisit"):
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response"
        assert original["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert original["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_pages_are_restored_from_first_capture_of_payload(spark, folder):
    records_df = read_archives(spark, str(folder)).filter("record_type != 'warcinfo'")

    restored = Counter()
    for row in collect_rows(resolve_revisits(records_df)):
        source = row["original"] or row
        assert row["payload_digest"] == warc_digest(source["payload"])
        restored[row["page_id"], source["payload"].decode(), source["page_id"]] += 1

    pages = [(page_id, html or "") for page_id, _, html in ROWS]
    first_id_by_html = {
        html: page_id for page_id, html in sorted(filter(lambda p: p[0], pages))[::-1]
    }
    assert restored == Counter(
        (page_id, html, first_id_by_html[html]) for page_id, html in pages
    )


def make_warc_record(
    record_id: int, year: int, body: str, *fields: str, kind: str = "response"
) -> str:
    """Build a synthetic WARC record as a third-party tool might write it."""
    block = f"HTTP/1.1 200 OK\r\n\r\n{body}"
    extra_headers = "".join(f"{line}\r\n" for line in fields)
    return (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Date: {year}-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: https://example.org/{record_id}\r\n{extra_headers}"
        f"Content-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory) -> dict[int, list[str]]:
    """Merge a crawl with an earlier one and return the header lines of each record."""
    input_dir = tmp_path_factory.mktemp("crawls")
    digest_header = f"WARC-Payload-Digest: {warc_digest(b'same')}"
    stale_headers = "WARC-Warcinfo-ID: <urn:test:0>", "warc-block-digest: sha1:OLD"
    later_crawl = [
        make_warc_record(2, 2021, "same", "WARC-IP-Address: 192.0.2.2", *stale_headers),
        make_warc_record(
            3, 2021, "", "WARC-Concurrent-To: <urn:test:2>", kind="request"
        ),
        make_warc_record(
            4, 2022, "", digest_header, "WARC-Refers-To: <urn:test:2>", kind="revisit"
        ),
        make_warc_record(
            5, 2022, "", "WARC-Refers-To: <urn:test:elsewhere>", kind="revisit"
        ),
    ]
    earlier_crawl = [
        make_warc_record(1, 2020, "same", "WARC-Protocol: h2", "WARC-Protocol: tls/1.3")
    ]
    for name, records in {"earlier": earlier_crawl, "later": later_crawl}.items():
        (input_dir / f"{name}.warc.gz").write_bytes(
            gzip.compress("".join(records).encode())
        )

    output_dir = tmp_path_factory.mktemp("merged") / "archives"
    deduplicate_archives(spark, str(input_dir), str(output_dir))
    headers = [
        member.partition(b"\r\n\r\n")[0].decode()
        for member in read_gzip_members(output_dir)
    ]
    return {
        record_id: header.split("\r\n")
        for record_id in range(1, 6)
        for header in headers
        if f"WARC-Target-URI: https://example.org/{record_id}" in header
    }


def test_preserves_extra_headers_and_drops_stale_ones(merged):
    assert {"WARC-Protocol: h2", "WARC-Protocol: tls/1.3"} <= set(merged[1])
    assert {"WARC-Type: revisit", "WARC-IP-Address: 192.0.2.2"} <= set(merged[2])
    assert not [
        line for line in merged[2] if "Warcinfo" in line or line.endswith("sha1:OLD")
    ]


def test_request_still_references_response_converted_to_revisit(merged):
    assert "WARC-Record-ID: <urn:test:2>" in merged[2]
    assert "WARC-Concurrent-To: <urn:test:2>" in merged[3]


def test_existing_revisits_are_remapped_to_retained_response(merged):
    assert {"WARC-Record-ID: <urn:test:4>", "WARC-Refers-To: <urn:test:1>"} <= set(
        merged[4]
    )
    assert "WARC-Refers-To: <urn:test:elsewhere>" in merged[5]


def test_deduplicates_third_party_archives_above_payload_size_threshold(
    spark, tmp_path
):
    crawl = [
        (1, 2021, "long enough"),
        (2, 2020, "long enough"),
        (3, 2020, "no"),
        (4, 2020, "no"),
    ]
    content = "".join(make_warc_record(*page) for page in crawl).encode()
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(content))

    deduplicate_archives(
        spark, str(tmp_path / "crawl.warc.gz"), str(tmp_path / "out"), 3
    )

    records_df = read_archives(spark, str(tmp_path / "out")).filter(
        "record_type != 'warcinfo'"
    )
    refers_to_ids = [
        refers_to
        for _, refers_to in collect_sorted_tuples(records_df, "url", "refers_to_id")
    ]
    assert refers_to_ids == ["<urn:test:2>", None, None, None]


def test_truncated_archive_raises(spark, tmp_path):
    # Synthetic record whose block is shorter than its Content-Length.
    truncated_record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nshort"
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(truncated_record))

    with pytest.raises(PySparkException, match="ends inside a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    records_df = deduplicate_records(
        build_response_records(create_df(spark, [], PAGES_SCHEMA))
    )
    write_archives(records_df, str(tmp_path / "out"))

    assert (
        collect_rows(resolve_revisits(read_archives(spark, str(tmp_path / "out"))))
        == []
    )
