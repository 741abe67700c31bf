"""Incrementally build the sales fact table from item and order streams that arrive out of order.

Without a watermark, a stream-stream join would keep every item in state indefinitely and put all of
an order's items in one partition. This job instead stores only pending items (those with no order
yet) in a table, and processes each micro-batch with a regular join that Spark can split.

Seen orders and pending items are hash-bucketed by order ID. Each micro-batch reads seen orders only
from the buckets of items with no match in that batch, and rewrites pending items only in the
affected buckets. Small directories are compacted incrementally.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, xxhash64

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.narrowing import prefilter_by_key
from tallyhouse.schema import FACT_SALES, STAGE_ORDER_ITEMS, STAGE_ORDERS, TableSpec
from tallyhouse.sources.scratch import Scratch, resolve_output_root
from tallyhouse.sources.store import TableFolders, TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_store,
)
from tallyhouse.warehouse.facts import to_sales_rows, order_time_key

# Part of the storage layout, so it must not change while a store is in use.
BUCKETS = 32

_ORDER_COLUMNS = ["UserID", "TimeKey"]
SEEN_ORDERS = TableSpec(
    "seen_orders",
    tuple(map(FACT_SALES.field, ["OrderID", *_ORDER_COLUMNS])),
    key=("OrderID",),
)
PENDING_ITEMS = replace(FACT_SALES, name="waiting_items", foreign_keys=())


def build_partial_sales_rows(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Union items and orders into partial sales rows. Order rows have a null line number."""
    order_headers = orders.select(
        "order_id", "user_name", order_time_key().alias("time_key")
    )
    return to_sales_rows(union_all([items, order_headers]))


def complete_sales(store: TableStore, partial_sales: DataFrame) -> TableFolders:
    """Write the completed sales and join state for a batch of :func:`build_partial_sales_rows`.

    Items whose order has no valid timestamp can never be completed, so they are dropped.
    """
    is_order = isnull("LineItemNumber")
    has_order = col("has_order")
    with Scratch(store.spark) as scratch:
        partial_sales = scratch.materialize(partial_sales)
        orders = partial_sales.filter(is_order).select(*SEEN_ORDERS.columns)
        items = scratch.materialize(
            _join_orders(partial_sales.filter(~is_order), orders)
        )
        unmatched_items = items.filter(~has_order)
        order_counts = _count_rows_per_bucket(orders)
        unmatched_counts = _count_rows_per_bucket(unmatched_items)

        seen_orders = store.read(
            SEEN_ORDERS, _get_bucket_folders(store, SEEN_ORDERS, unmatched_counts)
        )
        seen_orders = prefilter_by_key(
            seen_orders, unmatched_items, ["OrderID"], sum(unmatched_counts.values())
        )
        affected_folders = _get_bucket_folders(
            store, PENDING_ITEMS, order_counts | unmatched_counts
        )
        retried_items = _join_orders(
            store.read(PENDING_ITEMS, affected_folders), orders
        )
        retried_items = scratch.materialize(
            retried_items.union(_join_orders(unmatched_items, seen_orders))
        )

        retained_folders, folders_to_compact = store.split_by_age(
            store.folders(FACT_SALES)
        )
        new_sales = (
            items.union(retried_items).filter(isnotnull("TimeKey")).drop("has_order")
        )
        sales = store.read(FACT_SALES, folders_to_compact).unionByName(new_sales)
        unaffected_folders = [
            folder
            for folder in store.folders(PENDING_ITEMS)
            if folder not in affected_folders
        ]
        return {
            FACT_SALES: [*retained_folders, store.write(FACT_SALES, sales)],
            PENDING_ITEMS: unaffected_folders
            + _write_buckets(store, PENDING_ITEMS, retried_items.filter(~has_order)),
            SEEN_ORDERS: _add_orders(store, orders, order_counts),
        }


def _join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        items.drop(*_ORDER_COLUMNS), orders.withColumn("found", lit(True)), "OrderID"
    )
    return joined_df.select(*FACT_SALES.columns, isnotnull("found").alias("has_order"))


def _add_orders(
    store: TableStore, orders: DataFrame, buckets: Collection[int]
) -> list[str]:
    bucket_folders = (
        _get_bucket_folders(store, SEEN_ORDERS, [bucket]) for bucket in buckets
    )
    folders_to_compact = [
        folder
        for folders in bucket_folders
        for folder in store.split_by_age(folders)[1]
    ]
    retained_folders = [
        folder
        for folder in store.folders(SEEN_ORDERS)
        if folder not in folders_to_compact
    ]
    return retained_folders + _write_buckets(
        store, SEEN_ORDERS, orders.union(store.read(SEEN_ORDERS, folders_to_compact))
    )


def _bucket() -> Column:
    return pmod(xxhash64("OrderID"), lit(BUCKETS)).alias("bucket")


def _count_rows_per_bucket(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy(_bucket()).count().collect())


def _get_bucket_folders(
    store: TableStore, spec: TableSpec, buckets: Collection[int]
) -> list[str]:
    return [
        folder
        for folder in store.folders(spec)
        if int(folder.rpartition("=")[2]) in buckets
    ]


def _write_buckets(store: TableStore, spec: TableSpec, rows: DataFrame) -> list[str]:
    bucketed_df = rows.select("*", _bucket()).hint("rebalance", "bucket")
    return list(store.write_split(spec, bucketed_df, "bucket").values())


def stream_sales_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each sales line exactly once, as soon as both its item and its order have arrived."""
    tables = Tables(spark, data_dir)
    partial_sales = build_partial_sales_rows(
        tables.stream(STAGE_ORDER_ITEMS, pace.files_per_batch),
        tables.stream(STAGE_ORDERS, pace.files_per_batch),
    )
    store = TableStore(spark, resolve_output_root(spark, output_dir), "live_sales")
    write_stream_to_store(
        partial_sales, store, lambda batch_df: complete_sales(store, batch_df), pace
    )
    return store.read(FACT_SALES)
