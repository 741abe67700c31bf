"""Test the tables written by feed loads. All feed data is synthetic."""

import json
import uuid
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.ingest.feeds import ORDER_ITEMS, ORDERS, PAYMENTS, SESSIONS, USERS, Feed
from tallyhouse.ingest.history import LOAD_HISTORY, LoadHistory, LoadResult
from tallyhouse.ingest.loader import FeedLoader
from tallyhouse.ingest.recovery import reset_failed_loads, retry_loads
from tallyhouse.operators import narrowing
from tallyhouse.plans.daily import feeds_to_answers
from tallyhouse.plans.load_findings import explain_conflicts
from tallyhouse.plans.loads import load_sessions_csv
from tallyhouse.schema import (
    AUDIT_FIELDS,
    CSV_LINES,
    FEED_LOADS,
    JSON_PAYLOADS,
    Field,
    TableSpec,
)
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables
from tests.support.plain_jobs import REFERENCE_JOBS, loaded
from tests.support.plain_loader import compute_md5
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def load(spark, tmp_path):
    """Return a helper that runs loads, each given as CSV lines (header first) or a JSON body."""

    def run_loads(feed: Feed, *contents: list[str] | str, staged=()) -> FeedLoader:
        loads, lines, payloads = [], [], []
        for load_id, content in enumerate(contents, start=1):
            metadata = {
                "load_id": load_id,
                "feed": feed.name,
                "dv_load_timestamp": f"stamp {load_id}",
            }
            if isinstance(content, str):
                loads.append(metadata | {"channel": "json"})
                payloads.append(metadata | {"payload_id": load_id, "body": content})
            else:
                loads.append(metadata | {"channel": "csv", "header_line": content[0]})
                for line in content[1:]:
                    lines.append(metadata | {"line_id": len(lines), "line_text": line})
        rows_by_table = {FEED_LOADS: loads, CSV_LINES: lines, JSON_PAYLOADS: payloads}
        if staged:
            rows_by_table[feed.staging] = staged
        for spec, rows in rows_by_table.items():
            append_rows(tmp_path / "data", spec, rows)
        source_tables = Tables(spark, tmp_path / "data")
        loader = FeedLoader(spark, str(tmp_path / "store"), feed, source_tables)
        loader.load(Inbox.from_tables(source_tables))
        return loader

    return run_loads


def routes(loader: FeedLoader) -> list[str]:
    log_df = loader.read(loader.feed.record_log)
    return [
        row[-1]
        for row in collect_sorted_tuples(
            log_df, "load_id", "source_id", "record_no", "route"
        )
    ]


def test_changed_record_is_archived_without_overwriting_staged_row(load):
    header = "order_id,order_status"
    loader = load(
        ORDERS, [header, "a,one", "b,one"], [header, "a,one", "b,two", "c,one"]
    )

    assert routes(loader) == ["new", "new", "duplicate", "collision", "new"]
    columns = ("order_id", "order_status", "dv_load_timestamp")
    staged = [("a", "one", "stamp 1"), ("b", "one", "stamp 1"), ("c", "one", "stamp 2")]
    assert collect_sorted_tuples(loader.read(ORDERS.staging), *columns) == staged
    archived = [("a", "one", "stamp 2"), ("b", "two", "stamp 2")]
    assert collect_sorted_tuples(loader.read(ORDERS.archive), *columns) == archived


def test_deduplication_matches_rejected_records_on_raw_key_only(load):
    header = "order_id,payment_sequential,payment_value"
    loader = load(PAYMENTS, [header, "a,1,abc", "a,1,5", "a,1.0,6", "a,01,7"])

    assert routes(loader) == ["rejected", "batch_duplicate", "new", "batch_duplicate"]


def test_keys_from_failed_loads_do_not_cause_conflicts(load):
    header = "user_name,customer_city"
    loader = load(
        USERS,
        [header, "a,one"],
        [header, "a,two", "b,one"],
        [header, "b,two", "c,one"],
        [header, "c,two", "d,one"],
        [header, "d,two"],
    )

    outcomes = [result.outcome for result in loader.history()]
    assert outcomes == ["loaded", "failed", "loaded", "failed", "loaded"]
    staged = collect_sorted_tuples(
        loader.read(USERS.staging), "user_name", "customer_city"
    )
    assert staged == [("a", "one"), ("b", "two"), ("c", "one"), ("d", "two")]


def test_matching_hash_under_different_key_is_a_duplicate(load):
    staged = [{"user_name": "other", "md5_hash": compute_md5(["a", None, None, None])}]
    loader = load(
        USERS, ["user_name", "a"], ["user_name,customer_city", "a,one"], staged=staged
    )

    assert routes(loader) == ["duplicate", "new"]


def test_quarantines_invalid_records_and_logs_truncation(load, caplog):
    lines = ["order_id,order_item_id,price,seller_id", "a,,1d,s", f"b,1,5,{'s' * 33}"]
    loader = load(
        ORDER_ITEMS, lines, '[{"order_id": "c", "price": 1.50}]', '[{"order_id": '
    )

    quarantine_df = loader.read(ORDER_ITEMS.quarantine)
    assert collect_sorted_tuples(
        quarantine_df, "route", "failed_columns", "original"
    ) == [
        ("rejected", ["order_item_id"], '{"order_id":"c","price":"1.50"}'),
        ("rejected", ["order_item_id", "price"], lines[1]),
        ("unreadable", [], '[{"order_id": '),
    ]
    assert collect_sorted_tuples(loader.cut_warnings(), "column_name", "original") == [
        ("seller_id", lines[2])
    ]
    assert "load 1 (order_items, csv) cut 1 values" in caplog.text


def test_decimal_columns_preserve_cents(load):
    fields = (Field("id", "string", 8), Field("amount", "decimal(6,2)"), *AUDIT_FIELDS)
    refunds = Feed(
        "refunds", TableSpec("stage_refunds", fields, ("id",)), PAYMENTS.rules
    )

    loader = load(
        refunds, ["id,amount", "a, 58.9", "b,1e4"], '[{"id": "a", "amount": 58.90}]'
    )

    assert routes(loader) == ["new", "rejected", "duplicate"]
    assert collect_sorted_tuples(loader.read(refunds.staging), "amount") == [
        (Decimal("58.90"),)
    ]


def test_empty_loads_complete_without_writing_rows(load, tmp_path):
    loader = load(USERS, ["user_name"], ["user_name", ""], "[]")

    assert [result.outcome for result in loader.history()] == ["empty"] * 3
    assert not list((tmp_path / "store").rglob("*.parquet"))


def test_interrupted_backlog_resumes_with_identical_results(spark, odd_dir, tmp_path):
    tables, feed = Tables(spark, odd_dir), PAYMENTS

    def run_pending_loads() -> list:
        loader = FeedLoader(spark, str(tmp_path), feed, tables)
        return loader.load(Inbox.from_tables(tables), loads_per_commit=5)

    with stopped_at_commit(lambda store: "loads" in store.note):
        run_pending_loads()
    assert len(run_pending_loads()) == 5
    assert run_pending_loads() == []

    expected = loaded(odd_dir, "csv", "json")
    actual = Tables(spark, tmp_path)
    assert_same_rows(actual.read(feed.staging), expected.staged[feed.name])
    archived = expected.routed(feed.name, "duplicate", "collision")
    archived = [{name: row[name] for name in feed.archive.columns} for row in archived]
    assert_same_rows(actual.read(feed.archive), archived)


@pytest.mark.parametrize(
    "exceeded", [["MAX_HASHED_KEYS"], ["MAX_HASHED_KEYS", "MAX_FILTERED_KEYS"]]
)
def test_batch_exceeding_key_limits_matches_reference(
    spark, odd_dir, tmp_path, configure, monkeypatch, exceeded
):
    for limit_name in exceeded:
        monkeypatch.setattr(narrowing, limit_name, 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, odd_dir)

    FeedLoader(spark, str(tmp_path), USERS, tables).load(Inbox.from_tables(tables))

    assert_same_rows(
        Tables(spark, tmp_path).users, loaded(odd_dir, "csv", "json").staged["users"]
    )


def test_deduplicates_hot_key_with_many_raw_representations(spark, tmp_path):
    header = "order_id,payment_sequential"
    pending_load = {
        "load_id": 1,
        "feed": "payments",
        "channel": "csv",
        "header_line": header,
    }
    lines = [f"o{n},1" if n % 3 else f"hot,1.{n % 1000}" for n in range(30_000)]
    append_rows(tmp_path, FEED_LOADS, [pending_load])
    append_rows(
        tmp_path,
        CSV_LINES,
        [
            {"load_id": 1, "line_id": n, "line_text": line}
            for n, line in enumerate(lines)
        ],
    )
    inbox = Inbox.from_tables(Tables(spark, tmp_path), ["csv"])

    (result,) = FeedLoader(spark, str(tmp_path / "store"), PAYMENTS).load(inbox)

    assert result.routes == {"new": 20_001, "batch_duplicate": 9_999}


def test_session_ids_are_unique_and_stable_across_reruns(spark, data_dir, tmp_path):
    rows = collect_rows(load_sessions_csv(spark, data_dir, str(tmp_path)))

    expected = loaded(data_dir, "csv").routed("sessions")
    assert_same_rows([row | {"event_id": None} for row in rows], expected)
    assert all(
        (row["event_id"] is None) == (row["route"] == "rejected") for row in rows
    )
    staged = read_rows(data_dir, SESSIONS.staging)
    event_ids = [row["event_id"] for row in rows + staged if row["event_id"]]
    assert sorted(event_ids) == sorted(
        {str(uuid.UUID(event_id)) for event_id in event_ids}
    )
    assert_same_rows(load_sessions_csv(spark, data_dir, str(tmp_path)), rows)


def test_end_to_end_pipeline_resumes_after_interruption(spark, odd_dir, tmp_path):
    with stopped_at_commit(lambda store: ORDERS.staging in store):
        feeds_to_answers(spark, odd_dir, str(tmp_path))

    result_df = feeds_to_answers(spark, odd_dir, str(tmp_path))

    assert_same_rows(result_df, REFERENCE_JOBS["feeds_to_answers"](odd_dir))


def buyers(*cities: str) -> str:
    """Build a JSON payload with one buyer per city, using the city's first letter as user_name."""
    return json.dumps(
        [{"user_name": city[0], "customer_city": city} for city in cities]
    )


def test_conflicts_are_compared_with_staging_as_of_load_time(load):
    loader = load(USERS, buyers("a1", "a1"), buyers("a2"), buyers("a3"))

    conflicts = collect_sorted_tuples(
        explain_conflicts(loader), "load_id", "cause", "changed_columns"
    )

    assert conflicts == [
        *[(1, "repeated_key", [])] * 2,
        (3, "changed_row", ["customer_city"]),
    ]


def test_retry_stages_valid_records_once_and_quarantines_conflicts(load):
    failing_payloads = buyers("a1", "a2", "b1", "c1", "d1"), buyers("e1", "e1", "b1")
    loader = load(USERS, *failing_payloads, buyers("c2", "d1"))
    with stopped_at_commit(lambda _: True):
        retry_loads(loader)

    retry_loads(loader, [1], now=datetime(2030, 1, 1))
    retry_loads(loader)
    version = loader.store.version
    retry_loads(loader)

    assert loader.store.version == version
    staged = collect_sorted_tuples(
        loader.read(USERS.staging), "customer_city", "dv_load_timestamp"
    )
    assert staged == [
        ("b1", "2030-01-01T00:00:00.000000"),
        ("c2", "stamp 3"),
        ("d1", "stamp 3"),
    ]
    assert collect_sorted_tuples(loader.read(USERS.archive), "customer_city") == [
        ("b1",),
        ("d1",),
    ]
    quarantined = collect_sorted_tuples(
        loader.read(USERS.quarantine).filter("load_id = 1"), "route"
    )
    assert quarantined == [("conflict",), ("conflict",), ("overtaken",)]
    assert loader.history()[1].retried == {"conflict": 2, "duplicate": 1}


def test_failed_loads_in_same_commit_can_be_reset_individually(load):
    loader = load(USERS, buyers("a1", "a2"), buyers("b1"), buyers("c1", "c2"))

    for load_id in (1, 2, 3):
        reset_failed_loads(loader, [load_id])

    assert [result.load_id for result in loader.history()] == [2]
    assert routes(loader) == ["new"]


def test_load_history_is_compacted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    results = [LoadResult(i, "users", "csv", {"new": i}, 0) for i in range(23)]
    for result in results:
        store.commit(replace={LOAD_HISTORY: LoadHistory(store).extended([result])})

    assert LoadHistory(store).results() == results
    assert len(store.folders(LOAD_HISTORY)) == 4
