"""Generate a small synthetic marketplace dataset that covers many edge cases."""

import csv
import io
import json
import math
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

from tallyhouse import schema
from tallyhouse.schema import Field, TableSpec
from tests.support.plain_loader import STAGING_SPECS, compute_md5
from tests.support.tables import append_rows

INPUT_TABLES = (
    schema.FEED_LOADS,
    schema.CSV_LINES,
    schema.JSON_PAYLOADS,
    schema.ORDER_ARCHIVE,
    *STAGING_SPECS.values(),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "N/A",
    "São",
    "📦",
    'a "b"',
    "a,b",
    "a\nb",
    "a\\b",
    "\t\x01\x7f",
]
EDGE_CASE_US_TIMESTAMPS = [
    *(
        None,
        "",
        "NULL",
        "2/30/2023 1:00",
        "2/29/2023 1:00",
        "13/1/2023 1:00",
        "1/2/2023 24:00",
    ),
    *(
        "1/2/2023 3:60",
        "1/2/0000 3:04",
        "0/2/2023 3:04",
        "1/0/2023 3:04",
        "1/2/2023 3:04\n",
    ),
    *(
        " 1/2/2023 3:04",
        "1/2/2023 3:4",
        "1/2/2023 3:04:05",
        "2023-01-02 03:04",
        "١/2/2023 3:04",
    ),
    *(
        "01/02/2023 03:04",
        "2/29/2024 0:00",
        "3/12/2023 2:30",
        "11/5/2023 1:30",
        "3/10/2024 2:00",
    ),
]
EDGE_CASE_ISO_TIMESTAMPS = [
    *(None, "", "2023-02-30 01:00:00", "2023-01-02 24:00:00", "2023-01-02 03:04:60"),
    *(
        "0000-01-02 03:04:05",
        "2023-01-02T03:04:05",
        "2023-01-02 03:04:05.5",
        "2023-1-2 03:04:05",
    ),
    *(
        "2023-01-02 03:04:05\n",
        "2023-03-12 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
    ),
]
EDGE_CASE_NUMERIC_VALUES = [
    *(
        "",
        " ",
        "\t",
        "NULL",
        " null ",
        "abc",
        "1,5",
        "nan",
        "inf",
        "Infinity",
        "3e10",
        "1e999",
    ),
    *(
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "٣",
        "--1",
        ".",
        "e3",
        "58.9",
        "-2.7",
        "2.5",
        "-2.5",
        "1e3",
    ),
    *("-0", " 7 ", "\v7\f", "04", "+4", "4.0", "7.", ".5"),
    *("2147483647.4", "2147483647.9", "-2147483648.5"),
    *("2147483648", "0.49999999999999994", "1.0", "01", "000000000000000000001"),
]
# Deliberately corrupted API responses.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "[]",
        "[{}]",
        "null",
        '{"problem": "try later"}',
        '[{"order_id": "o1"}',
    ),
    *(
        '[{"order_id": "o1"}] x',
        '[{"order_id": "o1"}, 5]',
        '[{"order_id": "o1"}, null]',
    ),
    *(
        "[{'order_id': 'o1'}]",
        '[{"price": NaN}]',
        '[{"price": 01}]',
        "[{1: 2}]",
        "[{}],[{}]",
    ),
]
_CATEGORICAL_VALUES = {
    "product_category": [
        "home_linen",
        "home linen",
        "Home_Linen",
        "toys",
        "garden",
        "é",
    ],
    "payment_type": [
        "credit_card",
        "credit card",
        "Credit_Card",
        "voucher",
        "voucher ",
    ],
    "order_status": ["delivered", "delivered", "shipped", "canceled"],
    "customer_state": ["Nórd", "nórd", "Nórd ", "Sul"],
    "seller_state": ["Nórd", "sul", "Sul"],
    "visit_month": ["Feb", "feb", "May"],
    "weekend": ["TRUE", "FALSE", "true"],
    "revenue": ["TRUE", "FALSE", "FALSE", "False", "TRUE "],
}
_ID_CARDINALITIES = dict(
    user_name=25, seller_id=10, product_id=30, order_id=120, feedback_id=99
)
_TIMESTAMPS = [f"2024-{month:02d}-01T02:00:00.000000" for month in range(1, 13)]


def write_empty_tables(folder: Path) -> str:
    for spec in INPUT_TABLES:
        append_rows(folder, spec, [])
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    generator = _EdgeCaseDataGenerator(random.Random(seed))
    staged = {feed: generator.staged_rows(spec) for feed, spec in STAGING_SPECS.items()}
    tables = {STAGING_SPECS[feed]: rows for feed, rows in staged.items()}
    tables[schema.ORDER_ARCHIVE] = generator.archive(staged["orders"])
    for spec, rows in (tables | generator.waiting_feeds(staged)).items():
        generator.random.shuffle(rows)
        append_rows(folder, spec, rows[::2])
        append_rows(folder, spec, rows[1::2])
    return str(folder)


class _EdgeCaseDataGenerator:
    def __init__(self, rng: random.Random):
        self.random = rng

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def row(self, spec: TableSpec, id_scale: int = 1) -> dict:
        event_time = datetime(2022, 11, 1) + timedelta(
            minutes=self.random.randrange(1_000_000)
        )
        row = {}
        for field in spec.data_fields:
            event_time += timedelta(minutes=self.random.randrange(-2000, 6000))
            while (
                value := self.value(field, event_time, id_scale)
            ) is None and field.name in spec.key:
                pass
            row[field.name] = value
        return row

    def value(self, field: Field, event_time: datetime, id_scale: int) -> object:
        choice = self.random.choice
        is_edge_case = self.chance(0.12)
        if field.name in _ID_CARDINALITIES:
            typical = f"{field.name[0]}{self.random.randrange(_ID_CARDINALITIES[field.name] * id_scale)}"
            return (
                choice([None, "", f"{typical} ", typical.upper(), "📦", "～"])
                if is_edge_case
                else typical
            )
        if field.type == "int":
            max_value = 300 if field.name in ("price", "payment_value") else 5
            return (
                choice([None, 0, -3, 10, 2**31 - 1])
                if is_edge_case
                else self.random.randint(1, max_value)
            )
        if field.type == "double":
            invalid_values = [None, -1.0, math.inf, math.nan]
            return (
                choice(invalid_values) if self.chance(0.03) else choice(range(40)) / 4
            )
        if field.width == 26:
            return (
                choice(EDGE_CASE_ISO_TIMESTAMPS)
                if is_edge_case
                else f"{event_time:%Y-%m}-01 10:00:30"
            )
        if field.width == 16 and "zip" not in field.name:
            typical = f"{event_time.month}/{event_time.day}/{event_time.year} {event_time.hour}:{event_time:%M}"
            return choice(EDGE_CASE_US_TIMESTAMPS) if self.chance(0.2) else typical
        return (
            choice(EDGE_CASE_TEXTS)
            if is_edge_case
            else choice(_CATEGORICAL_VALUES.get(field.name, ["01001", "riverside"]))
        )

    def staged_rows(self, spec: TableSpec) -> list[dict]:
        """Generate staging rows with unique keys, a few of them with stale or swapped hashes."""
        rows_by_key = {}
        for _ in range(2 * _ID_CARDINALITIES.get(spec.key[-1], 200)):
            row = self.row(spec)
            row |= {
                "md5_hash": compute_md5(list(row.values())),
                "dv_load_timestamp": self.stamp(),
            }
            row["event_id"] = str(uuid.UUID(int=self.random.getrandbits(128)))
            rows_by_key[tuple(row[name] for name in spec.key)] = row
        rows = list(rows_by_key.values())
        rows[0]["md5_hash"] = rows[0]["md5_hash"].upper()
        rows[1]["md5_hash"], rows[2]["md5_hash"] = (
            rows[2]["md5_hash"],
            rows[1]["md5_hash"],
        )
        return rows

    def stamp(self) -> str:
        return self.random.choice(_TIMESTAMPS)

    def changed(self, row: dict, spec: TableSpec) -> dict:
        name = self.random.choice(
            [name for name in spec.data_columns if name not in spec.key]
        )
        return row | {name: self.row(spec)[name]}

    def archive(self, orders: list[dict]) -> list[dict]:
        archive_rows = []
        for order in [*orders[:40], orders[0] | {"order_id": "never staged"}]:
            versions = [order, self.changed(order, schema.STAGE_ORDERS)]
            for timestamp in self.random.sample(
                _TIMESTAMPS, self.random.choice([1, 2, 3, 12])
            ):
                archive_rows.append(
                    self.random.choice(versions) | {"dv_load_timestamp": timestamp}
                )
        return archive_rows

    def waiting_feeds(
        self, staged: dict[str, list[dict]]
    ) -> dict[TableSpec, list[dict]]:
        """Generate pending loads whose rows overlap staging and other loads, sometimes modified."""
        feed_channels = [
            (feed, channel) for feed in STAGING_SPECS for channel in ("csv", "json")
        ] * 5
        feed_channels += [("coupons", "csv"), ("users", "xml")]
        self.random.shuffle(feed_channels)
        new_rows = {
            feed: [self.row(spec, 20) for _ in range(30)]
            for feed, spec in STAGING_SPECS.items()
        }
        loads, lines, bodies = [], [], []
        for load_id, (feed, channel) in enumerate(feed_channels, start=1):
            source = feed if feed in STAGING_SPECS else "users"
            records = self.records(
                STAGING_SPECS[source], new_rows[source] + staged[source][1:12]
            )
            header = self.header(STAGING_SPECS[source])
            loads.append(
                (load_id, feed, channel, f"2025-01-01T00:00:00.{load_id:06d}", header)
            )
            # Populate both channels for every load; jobs must read only the load's own channel.
            lines += [(load_id, line) for line in self.csv_lines(header, records)]
            bodies += [(load_id, body) for body in self.bodies(records)]
        return {
            schema.FEED_LOADS: [
                dict(
                    zip(
                        schema.FEED_LOADS.columns,
                        (*load, header and _csv(header)),
                        strict=True,
                    )
                )
                for *load, header in loads
            ],
            schema.CSV_LINES: [
                {"line_id": 3 * index, "load_id": load_id, "line_text": line}
                for index, (load_id, line) in enumerate(lines)
            ],
            schema.JSON_PAYLOADS: [
                {"payload_id": index, "load_id": load_id, "body": body}
                for index, (load_id, body) in enumerate(bodies)
            ],
        }

    def records(self, spec: TableSpec, pool: list[dict]) -> list[dict]:
        rows = self.random.sample(pool, self.random.choice([0, 4, 12, 20]))
        if rows and self.chance(0.4):
            rows[0] = self.changed(rows[0], spec)
        rows += [self.row(spec, 5000) for _ in rows]
        records = [{name: row[name] for name in spec.data_columns} for row in rows]
        if self.chance(0.4):
            records += map(dict, records[-6:])
        for record in records[len(rows) // 2 :]:
            field = self.random.choice(spec.data_fields)
            string_edge_cases = [
                "é📦" * 40,
                "é📦" * 41,
                "x" * ((field.width or 0) + 1),
                None,
                1.5,
                True,
            ]
            record[field.name] = self.random.choice(
                string_edge_cases if field.width else EDGE_CASE_NUMERIC_VALUES
            )
        self.random.shuffle(records)
        return records

    def header(self, spec: TableSpec) -> list[str] | None:
        names = self.random.sample(spec.data_columns, len(spec.data_columns))
        variants = [
            names[1:],
            [*names, "a, note"],
            [names[-1], *names],
            [names[0].upper(), *names],
        ]
        return self.random.choice([names] * 6 + variants + [None])

    def csv_lines(self, header: list[str] | None, records: list[dict]) -> list[str]:
        lines = [""]
        for record in records:
            cells = [
                record.get(name, 'by hand,\r\n\nsee "desk"')
                for name in header or record
            ]
            if self.chance(0.06):
                cells = self.random.choice(
                    [cells[:-1], [*cells, "extra"], header or cells, [" "]]
                )
            lines.append(
                _csv(cells, csv.QUOTE_ALL if self.chance(0.2) else csv.QUOTE_MINIMAL)
            )
        return lines

    def bodies(self, records: list[dict]) -> list[str | None]:
        bodies = self.random.sample(EDGE_CASE_PAYLOADS, 2)
        for start in range(0, len(records), 7):
            objects = [
                {
                    name: value
                    for name, value in record.items()
                    if value is not None or start % 2
                }
                | ({"Note": "1.50, 2]"} if self.chance(0.05) else {})
                for record in records[start : start + 7]
            ]
            body = json.dumps(
                objects, ensure_ascii=self.chance(0.5), indent=start % 3 or None
            )
            bodies.append(
                body.replace(": 1.5", self.random.choice([": 1.50", ": 15E-1"]))
            )
        return bodies


def _csv(cells: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")
