"""Pure-Python reference loader that processes loads and their records sequentially."""

import csv
import hashlib
import json
import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse import schema
from tallyhouse.schema import Field
from tests.support.tables import read_rows

STAGING_SPECS = {
    spec.name.removeprefix("stage_"): spec
    for spec in (*schema.KEYED_STAGING, schema.STAGE_SESSIONS)
}
LENIENT_FEEDS = ("products", "orders", "order_items", "payments")
TRUNCATING_FEEDS = ("orders", "order_items")
WHITESPACE = " \t\n\r\v\f"


def compute_md5(values: list) -> str:
    return hashlib.md5(json.dumps(values).encode()).hexdigest()


def parse_csv_line(line: str | None) -> list[str]:
    return next(csv.reader([line])) if line else []


def parse_payload(body: str | None) -> list[dict] | None:
    """Parse a JSON payload into records with string values, or return None if it is malformed."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        objects = json.loads(
            body or "[]", parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return None
    return [
        {
            name: json.dumps(cell) if isinstance(cell, bool) else cell
            for name, cell in item.items()
        }
        for item in objects
    ]


def parse_number(cell: str | None, type_name: str, mode: str) -> int | float | None:
    """Parse a number in ``lenient``, ``strict`` or ``rounded`` mode; raise ValueError if invalid."""
    if cell is None:
        return None
    text = cell.strip(WHITESPACE)
    if mode == "lenient" and text.upper() in ("", "NULL"):
        return None
    integer_only = mode == "strict" and type_name == "int"
    pattern = r"[+-]?\d+" if integer_only else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    if not re.fullmatch(pattern, text, re.ASCII) or not math.isfinite(
        number := float(text)
    ):
        raise ValueError(cell)
    if type_name == "double":
        return number
    integer = int(
        Decimal(number).to_integral_value(ROUND_HALF_UP)
        if mode == "rounded"
        else number
    )
    if not -(2**31) <= integer < 2**31:
        raise ValueError(cell)
    return integer


def iter_pending_loads(folder: str) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each load of a known feed with its records (``position``, ``cells``, CSV ``text``)."""
    lines = sorted(read_rows(folder, schema.CSV_LINES), key=lambda row: row["line_id"])
    payloads = sorted(
        read_rows(folder, schema.JSON_PAYLOADS), key=lambda row: row["payload_id"]
    )
    for load in sorted(
        read_rows(folder, schema.FEED_LOADS), key=lambda row: row["load_id"]
    ):
        if load["feed"] in STAGING_SPECS and load["channel"] == "csv":
            header = parse_csv_line(load["header_line"])
            yield load, [
                {
                    "position": {"line_id": line["line_id"]},
                    "cells": dict(
                        zip(
                            header,
                            parse_csv_line(text) + [None] * len(header),
                            strict=False,
                        )
                    ),
                    "text": text,
                }
                for line in lines
                if line["load_id"] == load["load_id"] and (text := line["line_text"])
            ]
        elif load["feed"] in STAGING_SPECS and load["channel"] == "json":
            yield load, [
                {
                    "position": {"payload_id": payload["payload_id"], "record_no": n},
                    "cells": item,
                }
                for payload in payloads
                if payload["load_id"] == load["load_id"]
                for n, item in enumerate(parse_payload(payload["body"]) or [])
            ]


class PlainLoader:
    """Apply pending loads for the given channels. ``log`` pairs each load with its routed rows."""

    def __init__(self, folder: str, channels: Collection[str] = ("csv", "json")):
        self.staged = {
            feed: read_rows(folder, spec) for feed, spec in STAGING_SPECS.items()
        }
        self.log = [
            (load, self._apply(load, records))
            for load, records in iter_pending_loads(folder)
            if load["channel"] in channels
            and (load["feed"], load["channel"]) != ("sessions", "json")
        ]

    def routed(self, feed: str, *routes: str) -> list[dict]:
        rows = (row for load, rows in self.log if load["feed"] == feed for row in rows)
        return [row for row in rows if not routes or row["route"] in routes]

    def _apply(self, load: dict, records: list[dict]) -> list[dict]:
        feed = load["feed"]
        spec = STAGING_SPECS[load["feed"]]
        deduplicate_batch = load["channel"] == "csv" and feed != "sessions"
        rows = []
        raw_keys = set()
        clean_key_counts = Counter()
        for record in records:
            values = _clean_record(load, record["cells"])
            raw_key = tuple(record["cells"].get(name) for name in spec.key)
            key = values and tuple(values.get(name) for name in spec.key)
            if deduplicate_batch and (raw_key in raw_keys or key in clean_key_counts):
                values = {"route": "batch_duplicate"}
            elif values is None:
                values = {"route": "rejected"}
            else:
                clean_key_counts[key] += 1
            raw_keys.add(raw_key)
            load_metadata = {"dv_load_timestamp": load["dv_load_timestamp"]}
            null_row = dict.fromkeys(["route", *spec.columns])
            rows.append(record["position"] | null_row | values | load_metadata)

        hash_by_key = {
            tuple(map(row.get, spec.key)): row["md5_hash"] for row in self.staged[feed]
        }
        staged_hashes = {row["md5_hash"] for row in self.staged[feed]}
        valid_rows = [row for row in rows if row["route"] is None]
        for row in valid_rows:
            key = tuple(row[name] for name in spec.key)
            md5_hash = row["md5_hash"]
            if deduplicate_batch and feed in LENIENT_FEEDS:
                matched_route = (
                    "duplicate" if hash_by_key.get(key) == md5_hash else "collision"
                )
                row["route"] = matched_route if key in hash_by_key else "new"
            elif feed != "sessions" and (
                clean_key_counts[key] > 1
                or (key in hash_by_key and md5_hash not in staged_hashes)
            ):
                row["route"] = "conflict"
            else:
                row["route"] = "duplicate" if md5_hash in staged_hashes else "new"
        if any(row["route"] == "conflict" for row in valid_rows):
            for row in valid_rows:
                row["route"] = (
                    "conflict" if row["route"] == "conflict" else "rolled_back"
                )
        self.staged[feed] += [
            {name: row[name] for name in spec.columns}
            for row in valid_rows
            if row["route"] == "new"
        ]
        return rows


def _clean_record(load: dict, cells: dict) -> dict | None:
    """Return a record's typed values and hash, or None if it fails validation."""
    feed = load["feed"]
    is_csv = load["channel"] == "csv"
    spec = STAGING_SPECS[feed]
    mode = ("lenient" if feed in LENIENT_FEEDS else "strict") if is_csv else "rounded"

    def parse_field(field: Field) -> object:
        cell = cells.get(field.name)
        if field.type != "string":
            return parse_number(cell, field.type, mode)
        if (
            cell
            and len(cell) > field.width
            and not (is_csv and feed in TRUNCATING_FEEDS)
        ):
            raise ValueError(cell)
        return cell and cell[: field.width]

    try:
        values = {field.name: parse_field(field) for field in spec.data_fields}
    except ValueError:
        return None
    if feed == "sessions":
        return values | {
            "md5_hash": compute_md5([None, *map(cells.get, spec.data_columns)])
        }
    if any(values[name] is None for name in spec.key):
        return None
    return values | {"md5_hash": compute_md5(list(values.values()))}
