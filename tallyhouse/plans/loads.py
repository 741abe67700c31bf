"""Jobs that load pending feeds from a data directory into staging.

Each job writes to ``output_dir`` and leaves ``data_dir`` unchanged. Rerunning with the same
``output_dir`` skips completed loads and processes the rest. Without an ``output_dir``, the job does
a trial run in a new directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ingest import routing
from tallyhouse.ingest.feeds import FEEDS, Feed
from tallyhouse.ingest.history import LoadResult
from tallyhouse.ingest.loader import FeedLoader
from tallyhouse.ingest.recovery import reset_failed_loads
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.sources.inbox import CHANNELS, CSV, JSON, Inbox
from tallyhouse.sources.scratch import resolve_output_root
from tallyhouse.sources.tables import Tables

# Maps each route to its column in the load report.
_ROUTE_COLUMNS = {
    routing.NEW: "new_rows",
    routing.DUPLICATE: "duplicates",
    routing.COLLISION: "collisions",
    routing.BATCH_DUPLICATE: "batch_duplicates",
    routing.REJECTED: "rejected",
    routing.CONFLICT: "conflicts",
    routing.ROLLED_BACK: "rolled_back",
    routing.UNREADABLE: "unreadable_files",
}


def run_loaders(
    initial_tables: Tables,
    root: str,
    feeds: Sequence[Feed],
    inbox_factory: Callable[[FeedLoader], Inbox],
    corrected: Sequence[int] = (),
) -> list[LoadResult]:
    """Load feeds in parallel, since they share no tables, and return all completed loads."""

    def run_loader(feed: Feed) -> list[LoadResult]:
        loader = FeedLoader(initial_tables.spark, root, feed, initial_tables)
        reset_failed_loads(loader, corrected)
        loader.load(inbox_factory(loader))
        return loader.history()

    return [
        load
        for history in run_in_parallel(initial_tables.spark, run_loader, feeds)
        for load in history
    ]


def build_load_report(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """Return one row per load with its outcome and record counts by route."""
    counts_schema = ", ".join(
        f"{name} bigint" for name in ("records", *_ROUTE_COLUMNS.values())
    )
    rows = [
        (
            *(load.load_id, load.feed, load.channel, load.outcome, load.records),
            *(load.routes.get(route, 0) for route in _ROUTE_COLUMNS),
        )
        for load in results
    ]
    report_schema = (
        f"load_id bigint, feed string, channel string, outcome string, {counts_schema}"
    )
    return create_literal_df(spark, sorted(rows), report_schema)


def load_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
    channels: Sequence[str] = CHANNELS,
    corrected: Sequence[int] = (),
) -> DataFrame:
    """Run pending loads for all or selected feeds and channels, and report on each load.

    Both channels of a feed write to the same staging table. A failed load is rolled back and does
    not block later loads. If listed in ``corrected``, it is rerun against the current input.
    """
    tables = Tables(spark, data_dir)
    inbox = Inbox.from_tables(tables, channels)
    selected_feeds = [FEEDS[name] for name in feeds]
    root = resolve_output_root(spark, output_dir)
    results = run_loaders(tables, root, selected_feeds, lambda _: inbox, corrected)
    return build_load_report(spark, results).drop(_ROUTE_COLUMNS[routing.UNREADABLE])


def run_pending_loads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: Feed,
    channels: Sequence[str],
) -> FeedLoader:
    """Run one feed's pending loads for the given channels and return its loader."""
    tables = Tables(spark, data_dir)
    loader = FeedLoader(spark, resolve_output_root(spark, output_dir), feed, tables)
    loader.load(Inbox.from_tables(tables, channels))
    return loader


def load_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed_name: str,
    channel: str,
) -> DataFrame:
    """Run pending loads for one feed and channel, and return every record with its route."""
    feed = FEEDS[feed_name]
    loader = run_pending_loads(spark, data_dir, output_dir, feed, [channel])
    if channel == CSV:
        position_columns = [col("source_id").alias("line_id")]
    else:
        position_columns = [col("source_id").alias("payload_id"), col("record_no")]
    return (
        loader.read(feed.record_log)
        .filter((col("channel") == channel) & (col("route") != routing.UNREADABLE))
        .select(*position_columns, "route", *feed.staging.columns)
    )


def load_users_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load user CSVs: archive duplicates and roll back any file that changes a staged user."""
    return load_feed(spark, data_dir, output_dir, "users", CSV)


def load_sellers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load seller CSVs: archive duplicates and roll back any file that changes a staged seller."""
    return load_feed(spark, data_dir, output_dir, "sellers", CSV)


def load_products_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load product CSVs: cast measurements and archive duplicate and changed rows."""
    return load_feed(spark, data_dir, output_dir, "products", CSV)


def load_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order CSVs: truncate oversized strings and archive duplicate and changed rows."""
    return load_feed(spark, data_dir, output_dir, "orders", CSV)


def load_order_items_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order item CSVs: truncate strings, drop cents and archive duplicate and changed rows."""
    return load_feed(spark, data_dir, output_dir, "order_items", CSV)


def load_payments_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payment CSVs: drop cents and archive duplicate and changed rows."""
    return load_feed(spark, data_dir, output_dir, "payments", CSV)


def load_feedback_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feedback CSVs: require integer scores and roll back files that change a staged form."""
    return load_feed(spark, data_dir, output_dir, "feedback", CSV)


def load_sessions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load web session CSVs: assign session IDs and archive sessions seen in earlier loads."""
    return load_feed(spark, data_dir, output_dir, "sessions", CSV)


def load_users_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load user API payloads: archive duplicates and roll back loads with key violations."""
    return load_feed(spark, data_dir, output_dir, "users", JSON)


def load_sellers_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load seller API payloads: archive duplicates and roll back loads with key violations."""
    return load_feed(spark, data_dir, output_dir, "sellers", JSON)


def load_products_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load product API payloads: archive duplicates and roll back loads with key violations."""
    return load_feed(spark, data_dir, output_dir, "products", JSON)


def load_orders_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order API payloads: archive duplicates and roll back loads with key violations."""
    return load_feed(spark, data_dir, output_dir, "orders", JSON)


def load_order_items_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order item API payloads: archive duplicates and roll back loads with key violations."""
    return load_feed(spark, data_dir, output_dir, "order_items", JSON)


def load_payments_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payment API payloads: archive duplicates and roll back loads with key violations."""
    return load_feed(spark, data_dir, output_dir, "payments", JSON)


def load_feedback_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feedback API payloads: archive duplicates and roll back loads with key violations."""
    return load_feed(spark, data_dir, output_dir, "feedback", JSON)
