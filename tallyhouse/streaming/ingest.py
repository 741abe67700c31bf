"""Streaming ingestion of CSV feeds, with the same rules and target tables as batch ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ingest.feeds import ORDERS, Feed
from tallyhouse.ingest.loader import FeedLoader
from tallyhouse.schema import CSV_LINES
from tallyhouse.sources.inbox import CSV, Inbox
from tallyhouse.sources.scratch import resolve_output_root
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming.sinks import AVAILABLE_NOW, TriggerConfig, run_foreach_batch


def ingest_stream(
    tables: Tables, root: str, feed: Feed, pace: TriggerConfig = AVAILABLE_NOW
) -> FeedLoader:
    """Ingest a feed's CSV loads as their lines arrive, and return its loader.

    A load must be registered in ``feed_loads`` before its lines arrive, and they must all arrive
    together. A micro-batch only determines the high-water mark of load IDs. Each load is then read
    in full from the table, so no trigger setting can split it. The staging table is the stream's
    only state. Replaying a batch after a restart is idempotent, as completed loads are skipped.
    """
    loader = FeedLoader(tables.spark, root, feed, tables)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        inbox = Inbox.from_tables(tables, [CSV]).of_feeds(feed.name)
        load_id_col = col("load_id")
        batch_loads = (
            batch_df.select(load_id_col)
            .distinct()
            .join(inbox.loads, "load_id", "left_semi")
            .collect()
        )
        if not batch_loads:
            return
        ingested_counts = {load.load_id: load.records for load in loader.history()}
        skip_ids = ingested_counts.keys() - {row.load_id for row in batch_loads}
        # Files can arrive out of order, so also include earlier loads not yet seen in any batch.
        candidate_loads = inbox.loads.filter(
            (load_id_col <= max(batch_loads).load_id) & ~load_id_col.isin(skip_ids)
        )
        lines = inbox.of_loads(
            [row.load_id for row in candidate_loads.select(load_id_col).collect()]
        ).lines
        line_counts = dict(
            lines.filter(col("line_text") != "").groupBy(load_id_col).count().collect()
        )
        for load_id in line_counts.keys() & ingested_counts.keys():
            if line_counts.pop(load_id) != ingested_counts[load_id]:
                raise ValueError(f"load {load_id} got more lines after it was finished")
        if line_counts:
            loader.load(inbox.of_loads(list(line_counts)))

    run_foreach_batch(
        tables.stream(CSV_LINES, pace.files_per_batch),
        loader.store.root,
        process_batch,
        pace,
    )
    return loader


def stream_ingest_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest order files as they arrive, and return the staging table."""
    loader = ingest_stream(
        Tables(spark, data_dir), resolve_output_root(spark, output_dir), ORDERS, pace
    )
    return loader.read(ORDERS.staging)
