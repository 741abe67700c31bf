"""Test CSV and JSON parsing against Python's standard parsers. All feed data is synthetic."""

import csv
import gzip
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.ingest.feeds import ORDERS, USERS
from tallyhouse.ingest.loader import FeedLoader
from tallyhouse.plans.landed import (
    UNREADABLE_FILES,
    load_landed_feeds,
    read_landed_json,
)
from tallyhouse.quality.feed_checks import detect_schema_drift
from tallyhouse.schema import FEED_LOADS, JSON_PAYLOADS
from tallyhouse.sources.csv_text import parse_csv_records
from tallyhouse.sources.files import Location
from tallyhouse.sources.inbox import CSV, Inbox
from tallyhouse.sources.json_text import with_parsed_objects
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables
from tests.support.odd_tables import EDGE_CASE_PAYLOADS
from tests.support.plain_loader import parse_payload, parse_csv_line, iter_pending_loads
from tests.support.tables import read_rows, collect_rows, collect_sorted_tuples


def write_landing_file(landing_dir: Path, relative_path: str, content: str) -> None:
    path = landing_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


def test_csv_fields_are_mapped_by_header_name(spark):
    long_field = 'x""' * 100_000
    cases = {
        "1,2,3,4": ("4", "2"),
        "1,,3,": ("", ""),
        "1,2": (None, "2"),
        '1,"a,""b""\nc",3,"",5': ("", 'a,"b"\nc'),
        '1,5" disk,3,a\\': ("a\\", '5" disk'),
        f'1,"{long_field}",3, NULL ': (" NULL ", long_field.replace('""', '"')),
    }
    lines_df = spark.createDataFrame(
        pa.table({"load_id": [1] * 7, "line_text": ["", *cases]})
    )
    headers_df = spark.createDataFrame(
        pa.table({"load_id": [1], "header_line": ['a,"b",C,a']})
    )

    records = collect_rows(parse_csv_records(lines_df, headers_df, ["a", "b", "c"]))

    assert {row["line_text"]: (row["a"], row["b"]) for row in records} == cases
    assert {row["c"] for row in records} == {None}


def test_malformed_json_parsing_matches_python(spark):
    rng = random.Random(2)
    valid_json = '[{"a": 1.50, "bb": "x\\"1,\\\\\\u00e9", "ccc": null}, {"a": -0, "dd": true, "eee": 1E+3}]'
    bodies = [
        *EDGE_CASE_PAYLOADS,
        valid_json,
        json.dumps([{"a": "1," * 50_000}] + [{"b": 0.5}] * 3000),
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        mutation = rng.choice(["", *'[]{},:"\\ \n\t\f0-.e'])
        bodies.append(
            valid_json[:offset] + mutation + valid_json[offset + rng.choice([0, 1]) :]
        )

    for row in collect_rows(
        with_parsed_objects(spark.createDataFrame(pa.table({"body": bodies})))
    ):
        objects = (
            None if row["unreadable"] else [dict(item) for item in row["objects"] or []]
        )
        assert objects == parse_payload(row["body"]), row["body"]


@pytest.mark.parametrize(("block_bytes", "line_end"), [(37, "\n"), (200, "\r\n")])
def test_parses_csv_records_spanning_input_splits(
    spark, configure, tmp_path, block_bytes, line_end
):
    rng = random.Random(block_bytes)
    multiline_field = '"' + "z\n" * 40 + '"'
    fields = [
        "é",
        "",
        '5" disk',
        '"a\nb"',
        '"\n\n,\n"',
        '"a""\n""b"',
        '"x,y"',
        multiline_field,
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([0, 2, 2, 2]))) for _ in range(80)
    ]
    content = line_end.join(["a,b", *lines])
    write_landing_file(tmp_path, "users/csv/load_id=1/all.csv", content)
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})

    records_df = (
        LandingZone(spark, str(tmp_path), "users").inbox().records(CSV, ["a", "b"])
    )

    _, *reference_rows = filter(None, csv.reader(io.StringIO(content, newline="")))
    expected = [
        (source_id, *row) for source_id, row in enumerate(reference_rows, start=1)
    ]
    assert collect_sorted_tuples(records_df, "source_id", "a", "b") == expected


def test_each_landed_file_has_its_own_header(spark, tmp_path):
    write_landing_file(tmp_path, "users/csv/load_id=1/1.csv", "\ufeffa,b\n1,2\n3\n")
    write_landing_file(tmp_path, "users/csv/load_id=1/2.csv", "a,b\n")
    write_landing_file(tmp_path, "users/csv/load_id=1/3.csv", '"two\nlines",b,a\n0,4,5')
    write_landing_file(
        tmp_path, "users/csv/load_id=2/1.csv", "b\n6" + ',"x""y"' * 50_000 + "\n"
    )

    records_df = (
        LandingZone(spark, str(tmp_path), "users").inbox().records(CSV, ["a", "b"])
    )

    assert collect_sorted_tuples(records_df, "load_id", "source_id", "a", "b") == [
        (1, 1, "1", "2"),
        (1, 2, "3", None),
        (1, 3, "5", "4"),
        (2, 1, None, "6"),
    ]


def test_detects_schema_drift_across_all_headers_in_a_load(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "users/csv/load_id=1/1.csv",
        "user_name,customer_city,customer_state\na,b,c\n",
    )
    write_landing_file(
        tmp_path, "users/csv/load_id=1/2.csv", "user_name,customer_city,note\nd,e\n"
    )
    write_landing_file(tmp_path, "users/json/load_id=2/1.json", "[]")

    drift_df = detect_schema_drift(LandingZone(spark, str(tmp_path), "users").inbox())

    assert collect_sorted_tuples(drift_df) == [
        (1, "users", "csv", 2, 1, ["customer_state", "customer_zip_code"], ["note"]),
        (2, "users", "json", 0, 0, [], []),
    ]


def test_write_csv_preserves_line_order(spark, sample_dir, tmp_path):
    LandingZone(spark, str(tmp_path), "orders").write_csv(
        Inbox.from_tables(Tables(spark, sample_dir))
    )

    for load, records in iter_pending_loads(sample_dir):
        if (load["feed"], load["channel"]) == ("orders", "csv"):
            paths = sorted(
                tmp_path.glob(f"orders/csv/load_id={load['load_id']}/part-*")
            )
            buffers = [
                io.StringIO(path.read_bytes().decode(), newline="") for path in paths
            ]
            parsed_files = [list(csv.reader(buffer)) for buffer in buffers]
            assert {",".join(rows[0]) for rows in parsed_files} == {load["header_line"]}
            landed_rows = [row for rows in parsed_files for row in rows[1:] if row]
            assert landed_rows == [parse_csv_line(record["text"]) for record in records]


def make_payload_inbox(spark, bodies: dict[int, str | None]) -> Inbox:
    loads_df = spark.sql(
        "SELECT 7L load_id, 'users' feed, 'json' channel, '' dv_load_timestamp"
    )
    payloads = pa.table({"payload_id": [*bodies], "body": [*bodies.values()]})
    return Inbox(
        loads_df, payloads=spark.createDataFrame(payloads).withColumn("load_id", lit(7))
    )


def test_write_json_creates_exactly_one_file_per_payload(spark, tmp_path):
    bodies = {
        payload_id: f'[{{"user_name": "u{payload_id}"}}]' for payload_id in range(40)
    }

    LandingZone(spark, str(tmp_path), "users").write_json(
        make_payload_inbox(spark, bodies)
    )

    paths_by_name = {path.name: path for path in tmp_path.rglob("*")}
    expected = {
        f"payload_id={payload_id}.json": f"{body}\n"
        for payload_id, body in bodies.items()
    }
    assert set(paths_by_name) == {"users", "json", "load_id=7", *expected}
    assert {name: paths_by_name[name].read_text() for name in expected} == expected


@pytest.mark.parametrize("is_mounted", [True, False])
def test_json_round_trip_preserves_payload_ids_and_bodies(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    bodies = {-1: "", 2: '[{"a": "São 📦"}]\r\n', 3: "\ufeff[]", 2**40: "[\n]\n\n"}
    landing_zone = LandingZone(spark, f"file:{tmp_path}/two words", "users")

    landing_zone.write_json(make_payload_inbox(spark, bodies | {4: None}))

    assert (
        dict(collect_sorted_tuples(landing_zone.inbox().payloads, "payload_id", "body"))
        == bodies
    )


def test_small_json_files_use_at_most_one_partition_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for i in range(100 * num_cores):
        write_landing_file(tmp_path, f"users/json/load_id=1/{i}.json", "[]")

    payloads_df = LandingZone(spark, str(tmp_path), "users").inbox().payloads

    assert payloads_df.rdd.getNumPartitions() <= num_cores
    assert collect_sorted_tuples(payloads_df.groupBy("body").count()) == [
        ("[]", 100 * num_cores)
    ]


def test_reads_mixed_gzip_and_uncompressed_payloads(spark, tmp_path):
    write_landing_file(tmp_path, "users/json/load_id=1/a.json", "[]")
    (tmp_path / "users/json/load_id=1/b.json.gz").write_bytes(gzip.compress(b"[{}]"))

    payloads_df = LandingZone(spark, str(tmp_path), "users").inbox().payloads

    assert collect_sorted_tuples(payloads_df, "body") == [("[]",), ("[{}]",)]


def test_unreadable_landed_files_are_reported(spark, odd_dir, tmp_path):
    read_landed_json(spark, odd_dir, str(tmp_path), feed="orders")

    loads = {
        row["load_id"]: (row["feed"], row["channel"])
        for row in read_rows(odd_dir, FEED_LOADS)
    }
    expected = sorted(
        (row["payload_id"],)
        for row in read_rows(odd_dir, JSON_PAYLOADS)
        if loads[row["load_id"]] == ("orders", "json")
        and parse_payload(row["body"]) is None
    )
    unreadable_df = TableStore(spark, str(tmp_path), UNREADABLE_FILES.name).read(
        UNREADABLE_FILES
    )
    assert expected
    assert collect_sorted_tuples(unreadable_df, "payload_id") == expected


def test_deduplicates_records_across_csv_and_json_loads(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_root = str(tmp_path / "store")
    write_landing_file(
        landing_dir,
        "users/csv/load_id=1/a.csv",
        "customer_city,user_name\nNorth,u1\nSouth,u1\n",
    )
    load_landed_feeds(spark, str(landing_dir), store_root, feeds=["users", "sellers"])
    write_landing_file(
        landing_dir,
        "users/json/load_id=2/a.json",
        '[{"user_name": "u1", "customer_city": "North"}]',
    )
    write_landing_file(
        landing_dir, "users/json/load_id=2/b.json", '[{"user_name": "u2"}]'
    )

    report_df = load_landed_feeds(spark, str(landing_dir), store_root, feeds=["users"])

    counts = collect_sorted_tuples(
        report_df, "load_id", "new_rows", "duplicates", "batch_duplicates"
    )
    assert counts == [(1, 1, 0, 1), (2, 1, 1, 0)]
    staged = collect_sorted_tuples(
        Tables(spark, store_root).users, "user_name", "customer_city"
    )
    assert staged == [("u1", "North"), ("u2", None)]


@pytest.mark.parametrize("strays", [[10], [10, 40_000]])
def test_rejects_only_lines_with_unclosed_quotes(spark, tmp_path, configure, strays):
    lines = [f"o{i},u{i}" for i in range(50_000)]
    for i in strays:
        lines[i] = f'o{i},"u{i}'
    if len(strays) > 1:
        lines[45_000] = 'o45000,"two\nlines"'
    write_landing_file(
        tmp_path / "in",
        "orders/csv/load_id=1/a.csv",
        "\n".join(["order_id,user_name", *lines]),
    )
    configure({"spark.sql.files.maxPartitionBytes": "100000"})

    report_df = load_landed_feeds(
        spark, str(tmp_path / "in"), str(tmp_path), feeds=["orders"]
    )

    counts = collect_sorted_tuples(report_df, "records", "new_rows", "rejected")
    assert counts == [(50_000, 50_000 - len(strays), len(strays))]
    loader = FeedLoader(spark, str(tmp_path), ORDERS)
    quarantined = collect_sorted_tuples(
        loader.read(ORDERS.quarantine), "source_id", "original"
    )
    assert quarantined == [(i + 1, lines[i]) for i in strays]
    assert (
        loader.read(ORDERS.staging).filter("user_name = 'two\nlines'").count()
        == len(strays) - 1
    )


def test_reprocesses_failed_load_from_corrected_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_root = str(tmp_path / "store")
    write_landing_file(
        landing_dir,
        "users/json/load_id=1/a.json",
        '[{"user_name": "u1"}, {"user_name": "u1"}]',
    )
    write_landing_file(landing_dir, "users/json/load_id=1/b.json", "cut off")
    first_report_df = load_landed_feeds(
        spark, str(landing_dir), store_root, feeds=["users"]
    )
    assert collect_sorted_tuples(first_report_df, "outcome", "unreadable_files") == [
        ("failed", 1)
    ]
    write_landing_file(
        landing_dir,
        "users/json/load_id=1/a.json",
        '[{"user_name": "u1"}, {"user_name": "u2"}]',
    )

    second_report_df = load_landed_feeds(
        spark, str(landing_dir), store_root, feeds=["users"], corrected=[1]
    )

    assert collect_sorted_tuples(second_report_df, "outcome", "new_rows") == [
        ("loaded", 2)
    ]
    loader = FeedLoader(spark, store_root, USERS)
    logged_routes = collect_sorted_tuples(loader.read(USERS.record_log), "route")
    assert logged_routes == [("new",), ("new",), ("unreadable",)]
    assert loader.read(USERS.quarantine).count() == 1
