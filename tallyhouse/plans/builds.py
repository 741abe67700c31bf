"""Jobs that create, rebuild and refresh the warehouse tables.

Each job writes to ``output_dir``, or to a new directory if none is given, and returns results read
back from that location.
"""

from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, make_date

from tallyhouse import schema
from tallyhouse.ingest.cleaning import clean_value
from tallyhouse.ingest.feeds import FEEDS, ORDERS, Feed
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.joins import find_new_rows
from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.schema import DIM_TIME, TableSpec
from tallyhouse.sources.inbox import CSV, Inbox
from tallyhouse.sources.scratch import resolve_output_root
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables, open_staging_store
from tallyhouse.warehouse.dimensions import CALENDAR_SOURCE_COLUMNS, dim_time
from tallyhouse.warehouse.monthly_sales import (
    TIMESTAMPED_SALES,
    MonthlySales,
    year_month,
)
from tallyhouse.warehouse.placeholders import PLACEHOLDER_DIMENSIONS, PLACEHOLDERS
from tallyhouse.warehouse.star import Warehouse

# Load timestamp that separates the first incremental refresh from the second.
FIRST_REFRESH_CUTOFF = "2024-07-01"


def create_missing_tables(initial_tables: Tables, root: str) -> None:
    """Create any missing staging, archive and warehouse tables under ``root``.

    Existing tables are left unchanged. New staging and archive tables are seeded with a copy of
    their rows in ``initial_tables``, so ``root`` no longer depends on that source.
    """

    def create_feed_tables(feed: Feed) -> None:
        store = open_staging_store(initial_tables.spark, root, feed.staging)

        def seed_table(spec: TableSpec) -> list[str]:
            return (
                [store.write(spec, initial_tables.read(spec))]
                if initial_tables.existing_paths(spec)
                else []
            )

        store.create_missing((feed.staging, feed.archive), seed_table)

    run_in_parallel(initial_tables.spark, create_feed_tables, list(FEEDS.values()))
    Warehouse(initial_tables.spark, root).store.create_missing(schema.WAREHOUSE_TABLES)


def describe_tables(spark: SparkSession, root: str) -> DataFrame:
    """List the staging, archive and warehouse tables under ``root`` with stored keys and sizes."""
    tables = []
    for feed in FEEDS.values():
        store = open_staging_store(spark, root, feed.staging)
        tables += [("stage", store, feed.staging), ("archive", store, feed.archive)]
    warehouse_store = Warehouse(spark, root).store
    tables += [("dwh", warehouse_store, spec) for spec in schema.WAREHOUSE_TABLES]

    def describe_table(table: tuple[str, TableStore, TableSpec]) -> tuple:
        layer, store, spec = table
        definition = store.definition(spec)
        row_count = store.read(spec).count() if store.folders(spec) else 0
        return layer, spec.name, definition["key"], len(definition["fields"]), row_count

    result_schema = (
        "layer string, table_name string, key_columns array<string>, "
        "column_count int, row_count bigint"
    )
    return create_literal_df(
        spark, run_in_parallel(spark, describe_table, tables), result_schema
    )


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create all 25 tables and return their metadata.

    Setup is idempotent and runs twice. The metadata is read after the second, no-op pass.
    """
    root = resolve_output_root(spark, output_dir)
    for _ in range(2):
        create_missing_tables(Tables(spark, data_dir), root)
    return describe_tables(spark, root)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publish_orphans: bool = True,
) -> DataFrame:
    """Run the daily rebuild: overwrite five dimensions and three facts, and validate their keys."""
    warehouse = Warehouse(spark, resolve_output_root(spark, output_dir))
    checks = warehouse.rebuild(Tables(spark, data_dir), publish_orphans=publish_orphans)
    return create_literal_df(
        spark,
        map(attrgetter("table_name", "row_count", "orphan_rows", "keys_valid"), checks),
        "table_name string, row_count bigint, orphan_rows bigint, keys_valid boolean",
    )


def add_placeholder_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales star schema with placeholders for late-arriving dimension members.

    Returns the placeholders added to preserve referential integrity. Once the real row is staged,
    the next run drops its placeholder.
    """
    warehouse = Warehouse(spark, resolve_output_root(spark, output_dir))
    specs = (*PLACEHOLDER_DIMENSIONS, schema.DIM_ORDER, DIM_TIME, schema.FACT_SALES)
    warehouse.rebuild(
        Tables(spark, data_dir), specs, publish_orphans=False, placeholders=True
    )
    return warehouse.read(PLACEHOLDERS)


def build_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: TableSpec
) -> DataFrame:
    """Overwrite one warehouse table if it passes primary key validation, and return it."""
    warehouse = Warehouse(spark, resolve_output_root(spark, output_dir))
    warehouse.rebuild(Tables(spark, data_dir), [spec])
    return warehouse.read(spec)


def build_dim_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the user (buyer) dimension, with city and state in upper case."""
    return build_table(spark, data_dir, output_dir, schema.DIM_USER)


def build_dim_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the seller dimension, with city and state in upper case."""
    return build_table(spark, data_dir, output_dir, schema.DIM_SELLER)


def build_dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, with a default label for missing categories."""
    return build_table(spark, data_dir, output_dir, schema.DIM_PRODUCT)


def build_dim_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order dimension, parsing datetime strings into timestamps."""
    return build_table(spark, data_dir, output_dir, schema.DIM_ORDER)


def build_dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the time dimension from the dates on staged orders."""
    return build_table(spark, data_dir, output_dir, DIM_TIME)


def build_dim_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the web session dimension."""
    return build_table(spark, data_dir, output_dir, schema.DIM_SESSIONS)


def build_fact_payment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the payment fact table with a gapless surrogate key."""
    return build_table(spark, data_dir, output_dir, schema.FACT_PAYMENT)


def build_fact_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the feedback fact table from answered feedback forms."""
    return build_table(spark, data_dir, output_dir, schema.FACT_FEEDBACK)


def build_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact table from staged order items and their orders."""
    return build_table(spark, data_dir, output_dir, schema.FACT_SALES)


def extend_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new dates from pending order files to the time dimension.

    If the dimension does not exist, it is first built from staging. Returns the full dimension,
    with ``added`` flagging the dates inserted by this run.
    """
    tables = Tables(spark, data_dir)
    store = Warehouse(spark, resolve_output_root(spark, output_dir)).store
    if not store.folders(DIM_TIME):
        store.replace(DIM_TIME, dim_time(tables.orders))
    existing_df = store.read(DIM_TIME)

    pending_df = (
        Inbox.from_tables(tables, [CSV])
        .of_feeds(ORDERS.name)
        .records(CSV, CALENDAR_SOURCE_COLUMNS)
    )
    cleaned_columns = {
        name: clean_value(col(name), ORDERS.staging.field(name), ORDERS.rules[CSV])
        for name in CALENDAR_SOURCE_COLUMNS
    }
    new_dates_df = find_new_rows(
        dim_time(pending_df.withColumns(cleaned_columns)), existing_df, DIM_TIME.key
    )
    new_folders = [store.write(DIM_TIME, new_dates_df)]
    store.commit(append={DIM_TIME: new_folders})
    return existing_df.withColumn("added", lit(False)).union(
        store.read(DIM_TIME, new_folders).withColumn("added", lit(True))
    )


def refresh_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_before: str = FIRST_REFRESH_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the monthly sales fact table and report which months changed.

    The table is first refreshed up to the load timestamp ``first_before``, then all later items and
    orders are merged in. Line items are counted per month both as of that cutoff and in total, so
    reruns return the same report.
    """
    tables = Tables(spark, data_dir)
    sales = MonthlySales(spark, resolve_output_root(spark, output_dir))
    sales.refresh(tables.items, tables.orders, before=first_before)
    sales.refresh(tables.items, tables.orders)

    month_start = make_date(
        (year_month() / 100).cast("int"), year_month() % 100, lit(1)
    )
    return (
        sales.read(TIMESTAMPED_SALES)
        .groupBy(month_start.alias("order_month"))
        .agg(
            count_if(col("staged_at") < first_before).alias("lines_before"),
            count("*").alias("lines_after"),
            count_distinct("OrderID").alias("order_count"),
        )
        .withColumn("rewritten", col("lines_after") > col("lines_before"))
    )
