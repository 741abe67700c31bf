"""Jobs that process landing zone files, for feeds that are not delivered as tables."""

import logging
import posixpath
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.ingest.feeds import FEEDS
from tallyhouse.ingest.loader import FeedLoader
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.plans.loads import build_load_report, run_loaders
from tallyhouse.schema import FEED_LOADS, TableSpec, make_fields, text
from tallyhouse.sources.inbox import CSV, JSON, Inbox
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.scratch import materialize, resolve_output_root
from tallyhouse.sources.store import publish
from tallyhouse.sources.tables import Tables

logger = logging.getLogger(__name__)

UNREADABLE_FILES = TableSpec(
    "unreadable_files",
    (*make_fields("bigint", "load_id", "payload_id"), text("sent_text")),
    key=("load_id", "payload_id"),
)


def load_landed_feeds(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
    corrected: Sequence[int] = (),
    announced_in: str | None = None,
) -> DataFrame:
    """Ingest pending loads from a landing directory into staging and report on each load.

    Files from completed loads are not reread, except for failed loads listed in ``corrected``.
    Loads get the current UTC timestamp unless they are registered in the ``feed_loads`` table of
    the ``announced_in`` data directory. Registered loads keep their timestamps and are treated as
    empty if they have no files.
    """
    root = resolve_output_root(spark, output_dir)

    def build_pending_inbox(loader: FeedLoader) -> Inbox:
        feed_name = loader.feed.name
        completed_ids = [load.load_id for load in loader.history()]
        registered_loads = []
        if announced_in:
            feed_loads_df = Tables(spark, announced_in).read(FEED_LOADS)
            pending_df = feed_loads_df.filter(
                (col("feed") == feed_name) & ~col("load_id").isin(completed_ids)
            )
            registered_loads = pending_df.select(
                "load_id", "channel", "dv_load_timestamp"
            ).collect()
        return LandingZone(spark, landing_dir, feed_name).inbox(
            set(completed_ids), registered_loads
        )

    selected_feeds = [FEEDS[name] for name in feeds]
    return build_load_report(
        spark,
        run_loaders(
            Tables(spark, root), root, selected_feeds, build_pending_inbox, corrected
        ),
    )


def read_landed_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: str = "users",
) -> DataFrame:
    """Write a feed's pending CSV loads to a landing zone and read the raw records in file order."""
    landing_zone = _create_landing_zone(
        spark, resolve_output_root(spark, output_dir), feed
    )
    landing_zone.write_csv(Inbox.from_tables(Tables(spark, data_dir), [CSV]))
    columns = FEEDS[feed].staging.data_columns
    inbox = landing_zone.inbox()
    if inbox.lines is None:
        return _create_empty_records(spark, "load_id bigint, record_no bigint", columns)
    records_df = inbox.records(CSV, columns)
    return records_df.select("load_id", col("source_id").alias("record_no"), *columns)


def read_landed_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: str = "sellers",
) -> DataFrame:
    """Write a feed's pending API payloads to a landing zone and read back the raw records.

    Files that do not fully parse as a JSON array of objects are published to ``unreadable_files``.
    """
    root = resolve_output_root(spark, output_dir)
    landing_zone = _create_landing_zone(spark, root, feed)
    landing_zone.write_json(Inbox.from_tables(Tables(spark, data_dir), [JSON]))
    columns = FEEDS[feed].staging.data_columns
    inbox = landing_zone.inbox()
    if inbox.payloads is None:
        return _create_empty_records(
            spark, "payload_id bigint, record_no int, load_id bigint", columns
        )
    incoming_df = materialize(
        inbox.arrivals(JSON, columns)
        .withColumnRenamed("source_id", "payload_id")
        .drop("sent_object")
    )
    is_record = col("record_no").isNotNull()
    if unreadable_count := publish(
        UNREADABLE_FILES, incoming_df.filter(~is_record), root
    ).count():
        logger.warning("%d landed %s files are unreadable", unreadable_count, feed)
    return incoming_df.filter(is_record).select(
        "payload_id", "record_no", "load_id", *columns
    )


def _create_landing_zone(spark: SparkSession, root: str, feed: str) -> LandingZone:
    """Create a per-run landing zone so that files left by an interrupted run are never read."""
    landing_dir = posixpath.join(root, f"landing-{uuid4().hex}")
    logger.info("landing %s in %s", feed, landing_dir)
    return LandingZone(spark, landing_dir, feed)


def _create_empty_records(
    spark: SparkSession, position_schema: str, columns: Sequence[str]
) -> DataFrame:
    return create_literal_df(
        spark, [], ", ".join([position_schema, *(f"{name} string" for name in columns)])
    )
