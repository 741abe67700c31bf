"""Test that streaming matches batch results regardless of micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schema
from tallyhouse.ingest.feeds import ORDERS
from tallyhouse.ingest.loader import FeedLoader
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.sql_statements import load_statements
from tallyhouse.streaming import live_sales
from tallyhouse.streaming.ingest import stream_ingest_orders
from tallyhouse.streaming.live_sales import (
    SEEN_ORDERS,
    PENDING_ITEMS,
    complete_sales,
    build_partial_sales_rows,
    stream_sales_lines,
)
from tallyhouse.streaming.sinks import TriggerConfig
from tests.support.plain_jobs import loaded
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def test_items_stay_pending_only_until_their_order_arrives(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    items = [
        {"order_id": order_id, "order_item_id": 1}
        for order_id in ("late", "undated", "never")
    ]
    append_rows(input_dir, schema.STAGE_ORDER_ITEMS, items)
    append_rows(input_dir, schema.STAGE_ORDERS, [])
    assert stream_sales_lines(spark, input_dir, store_dir).isEmpty()
    orders = [
        {"order_id": "late", "order_date": "1/2/2024 3:04"},
        {"order_id": "undated"},
    ]
    append_rows(input_dir, schema.STAGE_ORDERS, orders)

    sales_df = stream_sales_lines(spark, input_dir, store_dir)

    assert collect_sorted_tuples(sales_df, "OrderID", "TimeKey") == [("late", 20240102)]
    pending_df = TableStore(spark, store_dir, "live_sales").read(PENDING_ITEMS)
    assert collect_sorted_tuples(pending_df, "OrderID") == [("never",)]


def test_streaming_ingest_matches_batch_after_restart(spark, odd_dir, tmp_path):
    input_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    for spec in (schema.FEED_LOADS, schema.STAGE_ORDERS):
        append_rows(input_dir, spec, read_rows(odd_dir, spec))
    expected = loaded(odd_dir, "csv")
    second_load_id = [
        load["load_id"] for load, _ in expected.log if load["feed"] == "orders"
    ][1]
    lines = read_rows(odd_dir, schema.CSV_LINES)
    append_rows(
        input_dir,
        schema.CSV_LINES,
        [line for line in lines if line["load_id"] <= second_load_id],
    )
    with stopped_at_commit(lambda store: store.version == 1, after=True):
        stream_ingest_orders(spark, input_dir, store_dir)
    append_rows(
        input_dir,
        schema.CSV_LINES,
        [line for line in lines if line["load_id"] > second_load_id],
    )

    staged_df = stream_ingest_orders(spark, input_dir, store_dir)

    assert_same_rows(staged_df, expected.staged["orders"])
    expected_archive = expected.routed("orders", "duplicate", "collision")
    expected_archive = [
        {name: row[name] for name in ORDERS.archive.columns} for row in expected_archive
    ]
    assert_same_rows(Tables(spark, store_dir).order_archive, expected_archive)


def test_one_file_per_batch_does_not_split_loads(spark, odd_dir, tmp_path):
    input_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    for spec in (schema.FEED_LOADS, schema.STAGE_ORDERS):
        append_rows(input_dir, spec, read_rows(odd_dir, spec))
    for file_index in range(3):
        append_rows(
            input_dir,
            schema.CSV_LINES,
            read_rows(odd_dir, schema.CSV_LINES)[file_index::3],
        )
    with stopped_at_commit(lambda store: store.version == 1, after=True):
        stream_ingest_orders(spark, input_dir, store_dir, ONE_FILE_PER_BATCH)

    staged_df = stream_ingest_orders(spark, input_dir, store_dir, ONE_FILE_PER_BATCH)

    assert_same_rows(staged_df, loaded(odd_dir, "csv").staged["orders"])


def test_live_sales_folder_count_stays_bounded_across_batches(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_sales, "BUCKETS", 2)
    tables = Tables(spark, sample_dir)
    store = TableStore(spark, str(tmp_path))
    partial_sales_df = materialize(
        build_partial_sales_rows(tables.items, tables.orders)
    )

    for batch_id in range(40):
        batch_df = partial_sales_df.filter(
            f"pmod(hash(OrderID, LineItemNumber), 40) = {batch_id}"
        )
        store.commit(replace=complete_sales(store, batch_df))

        assert len(store.folders(schema.FACT_SALES)) <= 6
        assert (
            len(store.folders(SEEN_ORDERS)) <= 12
            and len(store.folders(PENDING_ITEMS)) <= 2
        )
    expected = run_sql(sample_dir, load_statements()["build_fact_sales"])
    assert_same_rows(store.read(schema.FACT_SALES), expected)


def test_late_lines_for_completed_load_fail_the_stream(spark, tmp_path):
    input_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    load = {"load_id": 1, "feed": "orders", "channel": "csv", "header_line": "order_id"}
    lines = [
        {"load_id": 1, "line_id": line_id, "line_text": f"o{line_id}"}
        for line_id in range(3)
    ]
    append_rows(input_dir, schema.FEED_LOADS, [load])
    append_rows(input_dir, schema.CSV_LINES, lines[:2])
    assert stream_ingest_orders(spark, input_dir, store_dir).count() == 2
    append_rows(input_dir, schema.CSV_LINES, lines[2:])

    with pytest.raises(StreamingQueryException, match="load 1 got more lines"):
        stream_ingest_orders(spark, input_dir, store_dir)


def test_table_store_is_rejected_as_streaming_source(spark, tmp_path):
    FeedLoader(spark, str(tmp_path), ORDERS)

    with pytest.raises(ValueError, match="from a store"):
        Tables(spark, tmp_path).stream(ORDERS.staging)
