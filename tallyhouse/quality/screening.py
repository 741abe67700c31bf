"""Lightweight checks: screen incoming orders for duplicates and sample staged orders for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, least, lit, md5

from tallyhouse.ingest.cleaning import clean_records
from tallyhouse.ingest.feeds import ORDERS
from tallyhouse.operators.bloom import WORD_COLUMNS, BloomTable
from tallyhouse.operators.selection import get_top_n_per_group
from tallyhouse.schema import TableSpec, make_fields
from tallyhouse.sources.inbox import CSV, Inbox
from tallyhouse.sources.scratch import resolve_output_root
from tallyhouse.sources.store import TableStore, publish
from tallyhouse.sources.tables import Tables

STAGED_ORDER_HASHES = TableSpec(
    "staged_order_hashes", make_fields("bigint", "block", *WORD_COLUMNS), key=("block",)
)


def save_bloom_filter(orders: DataFrame, root: str) -> None:
    """Publish a Bloom filter of the staged orders' hashes."""
    bloom_filter = BloomTable.build(orders, "md5_hash")
    publish(
        STAGED_ORDER_HASHES,
        bloom_filter.blocks,
        root,
        block_count=bloom_filter.block_count,
    )


def load_bloom_filter(spark: SparkSession, root: str) -> BloomTable:
    """Load the latest Bloom filter published under ``root`` by :func:`save_bloom_filter`."""
    store = TableStore(spark, root, STAGED_ORDER_HASHES.name)
    return BloomTable(store.read(STAGED_ORDER_HASHES), store.note["block_count"])


def flag_possible_duplicates(inbox: Inbox, bloom_filter: BloomTable) -> DataFrame:
    """Fingerprint each incoming order record and flag those that may already be staged."""
    incoming_orders = inbox.of_feeds(ORDERS.name).records(
        CSV, ORDERS.staging.data_columns
    )
    hashes = clean_records(incoming_orders, ORDERS, CSV).select(
        col("source_id").alias("line_id"), "md5_hash"
    )
    return bloom_filter.probe(hashes, "md5_hash", "maybe_staged")


def sample_orders_by_status(
    orders: DataFrame, sample_size: int = 25, seed: str = "review:"
) -> DataFrame:
    """Return a stratified sample of up to ``sample_size`` orders per status.

    Selects the orders with the smallest hash of ``seed`` and order ID, so the sample is
    deterministic across runs and clusters. ``weight`` is the number of orders that each sampled
    order represents.
    """
    hashed_orders = orders.select(
        "order_id",
        "order_status",
        "order_date",
        md5(concat(lit(seed), "order_id")).alias("draw"),
    )
    sample = get_top_n_per_group(
        hashed_orders, ["order_status"], ["draw", "order_id"], sample_size
    )
    group_sizes = orders.groupBy(col("order_status").alias("status")).agg(
        count("*").alias("group_size")
    )
    weight = col("group_size") / least("group_size", lit(sample_size))
    return sample.join(
        group_sizes, col("order_status").eqNullSafe(col("status"))
    ).select(*hashed_orders.columns, "group_size", weight.alias("weight"))


def approx_staged_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the staged order hashes and screen incoming orders against it.

    Only records flagged ``maybe_staged`` need an exact lookup to confirm they are duplicates.
    """
    tables = Tables(spark, data_dir)
    root = resolve_output_root(spark, output_dir)
    save_bloom_filter(tables.orders, root)
    return flag_possible_duplicates(
        Inbox.from_tables(tables, [CSV]), load_bloom_filter(spark, root)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 25 staged orders per status for manual review."""
    return sample_orders_by_status(Tables(spark, data_dir).orders)
