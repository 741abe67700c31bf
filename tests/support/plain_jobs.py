"""Brute-force reference implementations of jobs that are hard to express in SQL, keyed by name."""

import calendar
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from datetime import date, datetime
from functools import cache, partial
from itertools import permutations
from tempfile import TemporaryDirectory

import numpy as np

from tallyhouse import schema
from tallyhouse.sql_statements import load_statements, with_shared_definitions
from tests.support.plain_loader import (
    TRUNCATING_FEEDS,
    LENIENT_FEEDS,
    STAGING_SPECS,
    WHITESPACE,
    PlainLoader,
    compute_md5,
    parse_payload,
    parse_number,
    parse_csv_line,
    iter_pending_loads,
)
from tests.support.tables import append_rows, read_rows, run_sql

REFERENCE_JOBS: dict[str, Callable[[str], list[dict]]] = {}


def register_reference_job(columns: str) -> Callable:
    """Register a tuple generator as the reference implementation of the job with the same name."""

    def register(job: Callable[[str], Iterator[tuple]]) -> Callable:
        REFERENCE_JOBS[job.__name__] = lambda folder: [
            dict(zip(columns.split(), row, strict=True)) for row in job(folder)
        ]
        return job

    return register


@cache
def loaded(folder: str, *channels: str) -> PlainLoader:
    return PlainLoader(folder, channels)


def _routed_records(feed: str, channel: str, folder: str) -> list[dict]:
    return loaded(folder, channel).routed(feed)


REFERENCE_JOBS.update(
    (f"load_{feed}_{channel}", partial(_routed_records, feed, channel))
    for feed in STAGING_SPECS
    for channel in ("csv", "json")
    if feed != "sessions"
)


@register_reference_job(
    "load_id feed channel outcome records new_rows duplicates collisions batch_duplicates "
    "rejected conflicts rolled_back"
)
def load_all_feeds(folder):
    routes = (
        "new duplicate collision batch_duplicate rejected conflict rolled_back".split()
    )
    for load, rows in loaded(folder, "csv", "json").log:
        route_counts = Counter(row["route"] for row in rows)
        outcome = (
            "failed" if route_counts["conflict"] else "loaded" if rows else "empty"
        )
        yield load["load_id"], load["feed"], load["channel"], outcome, len(rows), *(
            route_counts[route] for route in routes
        )


def _get_source_position(row: dict) -> tuple[int, int]:
    return row.get("line_id", row.get("payload_id")), row.get("record_no", 0)


_LINEAGE_COLUMNS = "load_id feed channel source_id record_no row_id row_sequence"


def _key(feed: str, row: dict) -> tuple:
    return (*map(row.get, STAGING_SPECS[feed].key), None)[:2]


def _get_lineage_values(load: dict, row: dict) -> tuple:
    return (
        load["load_id"],
        load["feed"],
        load["channel"],
        *_get_source_position(row),
        *_key(load["feed"], row),
    )


@register_reference_job(f"{_LINEAGE_COLUMNS} cause changed_columns")
def load_conflicts(folder):
    for feed, spec in STAGING_SPECS.items():
        staged = {_key(feed, row): row for row in read_rows(folder, spec)}
        for load, rows in loaded(folder, "csv", "json").log:
            rows = rows if load["feed"] == feed else []
            key_counts = Counter(_key(feed, row) for row in rows)
            for row in (row for row in rows if row["route"] == "conflict"):
                existing_row = staged.get(_key(feed, row), row)
                changed = [
                    name
                    for name in spec.data_columns
                    if existing_row[name] != row[name]
                ]
                cause = "changed_row" if changed else "stale_hash"
                cause = "repeated_key" if key_counts[_key(feed, row)] > 1 else cause
                yield *_get_lineage_values(load, row), cause, changed
            staged |= {_key(feed, row): row for row in rows if row["route"] == "new"}


@register_reference_job(f"{_LINEAGE_COLUMNS} route md5_hash staged_hash")
def retry_failed_load(folder):
    loader = loaded(folder, "csv", "json")
    for feed in STAGING_SPECS:
        hash_by_key, retried = {
            _key(feed, row): row["md5_hash"] for row in loader.staged[feed]
        }, []
        staged_hashes = set(hash_by_key.values())
        for load, rows in loader.log:
            for row in rows if load["feed"] == feed else []:
                key, route = _key(feed, row), row["route"]
                if route == "rolled_back":
                    new_hash_route = "overtaken" if key in hash_by_key else "new"
                    route = (
                        "duplicate"
                        if row["md5_hash"] in staged_hashes
                        else new_hash_route
                    )
                    if route == "new":
                        hash_by_key[key] = row["md5_hash"]
                        staged_hashes.add(row["md5_hash"])
                if row["route"] in ("conflict", "rolled_back"):
                    retried.append(
                        (key, (*_get_lineage_values(load, row), route, row["md5_hash"]))
                    )
        yield from ((*values, hash_by_key.get(key)) for key, values in retried)


@register_reference_job("domain spelling row_count match_key standard_label")
def unify_labels(folder):
    domains = {
        "_city": "city",
        "_state": "state",
        "_category": "category",
        "_status": "status",
    }
    counts = Counter(
        (domain, value)
        for spec in schema.KEYED_STAGING
        for row in read_rows(folder, spec)
        for name, value in row.items()
        for suffix, domain in (domains | {"payment_type": "payment_type"}).items()
        if name.endswith(suffix) and value is not None
    )
    groups = defaultdict(list)
    for (domain, spelling), row_count in counts.items():
        key = re.sub(f"[_{WHITESPACE}]+", " ", spelling.upper()).strip(" ")
        groups[domain, key].append((-row_count, spelling))
    for (domain, key), spellings in groups.items():
        label = None if key in ("", "NULL") else min(spellings)[1]
        yield from (
            (domain, spelling, -neg_count, key, label)
            for neg_count, spelling in spellings
        )


@register_reference_job("question label month_number total percentage")
def query_warehouse(folder):
    def run_query(name: str) -> list[list]:
        return [list(row.values()) for row in run_sql(folder, load_statements()[name])]

    yield from (
        ("season", name, None, orders, None)
        for name, orders in run_query("peak_season")
    )
    yield from (
        ("month", name, n, orders, None) for n, name, orders in run_query("peak_month")
    )
    yield from (
        ("payment_type", name, None, *metrics)
        for name, *metrics in run_query("payment_mix")
    )
    yield from (
        ("table", name, None, count, None)
        for name, count, *_ in run_query("rebuild_warehouse")
    )
    orphans = {(order, line) for _, order, line, _ in run_query("check_foreign_keys")}
    sales = [row for row in run_query("build_fact_sales") if None not in row[:6]]
    matched_count = sum((order, line) not in orphans for order, _, line, *_ in sales)
    yield "star", "Fact_SalesLineItem", None, matched_count, None


@register_reference_job("load_id feed channel column_name rejected cut")
def load_faults_by_column(folder):
    routed = {load["load_id"]: rows for load, rows in loaded(folder, "csv", "json").log}
    for load, records in iter_pending_loads(folder):
        feed = load["feed"]
        channel = load["channel"]
        spec = STAGING_SPECS[load["feed"]]
        mode = (
            "rounded"
            if channel == "json"
            else "lenient" if feed in LENIENT_FEEDS else "strict"
        )
        pairs = zip(records, routed.get(load["load_id"], []), strict=False)
        deduplicated = [
            raw["cells"] for raw, row in pairs if row["route"] != "batch_duplicate"
        ]
        for field in spec.data_fields:
            error_counts = Counter()
            for value in (cells.get(field.name) for cells in deduplicated):
                try:
                    value = (
                        value if field.width else parse_number(value, field.type, mode)
                    )
                    error_counts["rejected"] += value is None and field.name in spec.key
                except ValueError:
                    error_counts["rejected"] += 1
                if field.width and len(value or "") > field.width:
                    error_counts[
                        (
                            "cut"
                            if channel == "csv" and feed in TRUNCATING_FEEDS
                            else "rejected"
                        )
                    ] += 1
            if error_counts.total():
                yield load["load_id"], feed, channel, field.name, error_counts[
                    "rejected"
                ], error_counts["cut"]


@register_reference_job("section label total")
def feeds_to_answers(folder):
    with TemporaryDirectory() as staging_dir:
        for feed, rows in loaded(folder, "csv").staged.items():
            append_rows(staging_dir, STAGING_SPECS[feed], rows)
        for row in run_sql(staging_dir, load_statements()["rebuild_warehouse"]):
            yield "table", row["table_name"], row["row_count"]
            if row["table_name"] == "Fact_SalesLineItem":
                yield "orphans", row["table_name"], row["orphan_rows"]
        for row in run_sql(staging_dir, load_statements()["peak_season"]):
            yield "season", row["Season"], row["TotalOrders"]
        for row in run_sql(staging_dir, load_statements()["peak_month"]):
            yield "month", calendar.month_name[row["MonthNumber"]], row["TotalOrders"]
        for row in run_sql(staging_dir, load_statements()["payment_mix"]):
            yield "payment_type", row["PaymentType"], row["NumberOfPayments"]


@register_reference_job(" ".join(schema.STAGE_ORDERS.columns))
def stream_ingest_orders(folder):
    return (row.values() for row in loaded(folder, "csv").staged["orders"])


def _iter_feed_loads(
    folder: str, feed: str, channel: str
) -> Iterator[tuple[dict, list[dict]]]:
    for load, records in iter_pending_loads(folder):
        if (load["feed"], load["channel"]) == (feed, channel):
            yield load, records


def _iter_first_record_per_key(folder: str, feed: str) -> Iterator[tuple[dict, dict]]:
    for load, records in _iter_feed_loads(folder, feed, "csv"):
        first_by_key = {
            tuple(map(row["cells"].get, STAGING_SPECS[feed].key)): row
            for row in reversed(records)
        }
        yield from ((load, record) for record in first_by_key.values())


@register_reference_job(
    "load_id record_no user_name customer_zip_code customer_city customer_state"
)
def read_landed_csv(folder):
    for load, records in _iter_feed_loads(folder, "users", "csv"):
        for record_no, record in enumerate(records, start=1):
            yield load["load_id"], record_no, *map(
                record["cells"].get, STAGING_SPECS["users"].data_columns
            )


@register_reference_job(
    "payload_id record_no load_id seller_id seller_zip_code seller_city seller_state"
)
def read_landed_json(folder):
    for load, records in _iter_feed_loads(folder, "sellers", "json"):
        for record in records:
            cells = map(record["cells"].get, STAGING_SPECS["sellers"].data_columns)
            yield *record["position"].values(), load["load_id"], *cells


def _parse_number_or_raw(cell: str | None, mode: str) -> int | str | None:
    """Parse a cell as an integer, returning the raw value if parsing fails."""
    try:
        return parse_number(cell, "int", mode)
    except ValueError:
        return cell


@register_reference_job("line_id load_id feed failed_columns original_line")
def rejected_records(folder):
    for feed in ("products", "order_items", "payments"):
        int_columns = [
            field.name for field in STAGING_SPECS[feed].fields if field.type == "int"
        ]
        for load, record in _iter_first_record_per_key(folder, feed):
            parsed = {
                name: _parse_number_or_raw(record["cells"].get(name), "lenient")
                for name in int_columns
            }
            if failed := [
                name for name, value in parsed.items() if isinstance(value, str)
            ]:
                yield record["position"]["line_id"], load[
                    "load_id"
                ], feed, failed, record["text"]


@register_reference_job(
    "line_id column_name feed original_length max_length kept_value"
)
def truncation_warnings(folder):
    for feed in TRUNCATING_FEEDS:
        for _, record in _iter_first_record_per_key(folder, feed):
            for field in STAGING_SPECS[feed].data_fields:
                cell = record["cells"].get(field.name) or ""
                width = field.width
                if width and len(cell) > width:
                    line_id = record["position"]["line_id"]
                    yield line_id, field.name, feed, len(cell), width, cell[:width]


@register_reference_job(
    "load_id feed channel records malformed missing_columns extra_columns"
)
def feed_schema_drift(folder):
    payloads = read_rows(folder, schema.JSON_PAYLOADS)
    malformed_counts = Counter(
        row["load_id"] for row in payloads if parse_payload(row["body"]) is None
    )
    for load, records in iter_pending_loads(folder):
        expected_columns = set(STAGING_SPECS[load["feed"]].data_columns)
        if load["channel"] == "csv":
            header = parse_csv_line(load["header_line"])
            observed_schemas = [set(header)]
            malformed = sum(
                len(parse_csv_line(row["text"])) != len(header) for row in records
            )
        else:
            observed_schemas, malformed = [
                set(row["cells"]) for row in records
            ], malformed_counts[load["load_id"]]
        missing = sorted(
            {name for names in observed_schemas for name in expected_columns - names}
        )
        extra = sorted(
            {name for names in observed_schemas for name in names - expected_columns}
        )
        load_metadata = load["load_id"], load["feed"], load["channel"]
        yield *load_metadata, len(records), malformed, missing, extra


@register_reference_job("load_id feed key_1 key_2 problem records")
def check_primary_keys(folder):
    for load, records in iter_pending_loads(folder):
        key_counts = Counter(
            tuple(map(row["cells"].get, STAGING_SPECS[load["feed"]].key))
            for row in records
        )
        for key, count in key_counts.items():
            if load["feed"] != "sessions" and (None in key or count > 1):
                problem = "null_key" if None in key else "repeated"
                yield load["load_id"], load["feed"], *(*key, None)[:2], problem, count


@register_reference_job("feedback_id status differing_columns")
def reconcile_feedback_channels(folder):
    feedback_by_id = defaultdict(dict)
    for channel in ("csv", "json"):
        for _, records in _iter_feed_loads(folder, "feedback", channel):
            for cells in (record["cells"] for record in records):
                score = _parse_number_or_raw(cells.get("feedback_score"), "strict")
                feedback = cells | {"feedback_score": score}
                feedback_by_id[cells.get("feedback_id")].setdefault(channel, feedback)
    feedback_by_id.pop(None, None)
    for feedback_id, by_channel in feedback_by_id.items():
        if len(by_channel) == 1:
            yield feedback_id, f"{next(iter(by_channel))}_only", []
        else:
            columns = STAGING_SPECS["feedback"].data_columns
            differing = [
                name
                for name in columns
                if by_channel["csv"].get(name) != by_channel["json"].get(name)
            ]
            yield feedback_id, "different" if differing else "same", differing


@register_reference_job("table_name row_id row_sequence stored_hash computed_hash")
def fingerprint_audit(folder):
    for spec in schema.KEYED_STAGING:
        for row in read_rows(folder, spec):
            computed_hash = compute_md5([row[name] for name in spec.data_columns])
            if computed_hash != row["md5_hash"]:
                yield spec.name, *(*map(row.get, spec.key), None)[:2], row[
                    "md5_hash"
                ], computed_hash


@register_reference_job(
    "table_name column_name row_count null_count blank_count distinct_count smallest largest"
)
def staging_profile(folder):
    for spec in schema.KEYED_STAGING:
        rows = read_rows(folder, spec)
        for name in spec.data_columns:
            values = [row[name] for row in rows if row[name] is not None]
            strings = [value for value in values if isinstance(value, str)]
            sizes = [len(text) for text in strings] or values or [None]
            blank_count = sum(not text.strip(WHITESPACE) for text in strings)
            counts = len(rows), len(rows) - len(values), blank_count, len(set(values))
            yield spec.name, name, *counts, min(sizes), max(sizes)


def _get_calendar_days(rows: list[dict], width: int | None) -> set[date]:
    days = set()
    for row in rows:
        for name in (
            "order_date",
            "order_approved_date",
            "pickup_date",
            "delivered_date",
        ):
            text = (row.get(name) or "")[:width]
            if re.fullmatch(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", text, re.ASCII):
                try:
                    days.add(datetime.strptime(text, "%m/%d/%Y %H:%M").date())
                except ValueError:
                    continue
    return days


@register_reference_job("TimeKey FullDate Year Quarter Month Day DayOfWeek added")
def extend_calendar(folder):
    existing_days = _get_calendar_days(read_rows(folder, schema.STAGE_ORDERS), None)
    pending_orders = [
        row["cells"]
        for _, rows in _iter_feed_loads(folder, "orders", "csv")
        for row in rows
    ]
    for day in existing_days | _get_calendar_days(pending_orders, 16):
        date_parts = (
            day.year,
            (day.month + 2) // 3,
            day.month,
            day.day,
            day.isoweekday() % 7,
        )
        yield int(f"{day:%Y%m%d}"), day, *date_parts, day not in existing_days


def _count_product_cooccurrences(folder: str) -> dict[str, Counter]:
    """Count the baskets that each product shares with every other product."""
    baskets_sql = "SELECT list(product_id) AS products FROM baskets GROUP BY order_id"
    weights = {}
    for basket in run_sql(folder, with_shared_definitions(baskets_sql)):
        for product in basket["products"]:
            weights.setdefault(product, Counter())
        for product, other in permutations(basket["products"], 2):
            weights[product][other] += 1
    return weights


@register_reference_job("product_id family_id family_size")
def product_families(folder):
    weights = _count_product_cooccurrences(folder)
    visited = set()
    for root in sorted(weights):
        if root not in visited:
            component = [root]
            visited.add(root)
            for product in component:
                neighbours = {
                    other for other, weight in weights[product].items() if weight >= 2
                }
                component += neighbours - visited
                visited |= neighbours
            yield from ((product, root, len(component)) for product in component)


@register_reference_job("product_id neighbours score")
def product_centrality(folder):
    weights = {
        product: edges
        for product, edges in _count_product_cooccurrences(folder).items()
        if edges
    }
    weighted_degree = {product: edges.total() for product, edges in weights.items()}
    scores = {product: 1 / len(weights) for product in weights}
    for _ in range(10):
        scores = {
            product: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[other] * weight / weighted_degree[other]
                for other, weight in edges.items()
            )
            for product, edges in weights.items()
        }
    return (
        (product, len(weights[product]), score) for product, score in scores.items()
    )


@register_reference_job("category forecast_month forecast_lines")
def category_demand_forecast(folder):
    lines_sql = "SELECT category, year(ordered_at) * 12 + month(ordered_at) - 1 FROM category_lines"
    demand = Counter(
        tuple(row.values())
        for row in run_sql(folder, with_shared_definitions(lines_sql))
    )
    observed_months = [month for _, month in demand]
    if not observed_months or max(observed_months) - min(observed_months) < 11:
        return
    months = range(min(observed_months), max(observed_months) + 7)
    seasons = [(12, 1, 2), (3, 4, 5), (6, 7, 8), (9, 10, 11)]
    design_matrix = np.array(
        [
            [step, *(m % 12 + 1 in season for season in seasons)]
            for step, m in enumerate(months)
        ]
    )
    for category in {category for category, _ in demand}:
        coefs = np.linalg.lstsq(
            design_matrix[:-6], [demand[category, month] for month in months[:-6]]
        )[0]
        for month, value in zip(months[-6:], design_matrix[-6:] @ coefs, strict=True):
            yield category, date(month // 12, month % 12 + 1, 1), float(
                value * (value >= 1e-6)
            )
