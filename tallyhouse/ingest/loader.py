"""Commit a feed's pending loads to its staging, archive and quarantine tables."""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, size, when

from tallyhouse.ingest import routing
from tallyhouse.ingest.cleaning import clean_records
from tallyhouse.ingest.feeds import POSITION_COLUMNS, Feed
from tallyhouse.ingest.history import LOAD_HISTORY, LoadHistory, LoadResult
from tallyhouse.operators.frames import union_all
from tallyhouse.schema import TableSpec
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Tables, open_staging_store

logger = logging.getLogger(__name__)

# Maximum number of loads routed and committed per batch. A larger backlog takes several commits.
LOADS_PER_COMMIT = 32

# Routes written to each destination table. Records on other routes are only logged.
_DESTINATIONS = {
    "staging": (routing.NEW,),
    "archive": (routing.DUPLICATE, routing.COLLISION),
    "quarantine": (routing.REJECTED, routing.UNREADABLE),
}
_RETRY_DESTINATIONS = _DESTINATIONS | {
    "quarantine": (routing.CONFLICT, routing.SUPERSEDED)
}


class FeedLoader:
    """Loads one feed into the staging area under ``root``.

    If the feed's tables do not exist under ``root`` yet, they are initialized from ``seed``. The
    seed files are referenced in place and are never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, seed: Tables | None = None
    ):
        self.feed = feed
        self.store = open_staging_store(spark, root, feed.staging)
        self.finished = LoadHistory(self.store)
        self.store.create_missing(
            (feed.staging, feed.archive),
            lambda spec: seed.existing_paths(spec) if seed else (),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the feed's staging table, archive, quarantine, record log or retry log."""
        return self.store.read(spec)

    def cut_warnings(self) -> DataFrame:
        """Return one row per truncated value, with its position, column name and raw line."""
        return (
            self.read(self.feed.record_log)
            .filter(col("route") != routing.BATCH_DUPLICATE)
            .select(
                *POSITION_COLUMNS,
                explode("cut_columns").alias("column_name"),
                "original",
            )
        )

    def history(self) -> list[LoadResult]:
        """Return all completed loads, including failed and empty ones, ordered by ``load_id``."""
        return self.finished.results()

    def load(
        self, inbox: Inbox, loads_per_commit: int = LOADS_PER_COMMIT
    ) -> list[LoadResult]:
        """Apply the feed's pending loads in ``load_id`` order and return their results.

        Rows and results are committed atomically, so an interrupted run never leaves a load
        partially applied, and the next run resumes with the remaining loads.
        """
        completed_ids = [load.load_id for load in self.history()]
        pending = inbox.of_feeds(self.feed.name).loads.filter(
            col("channel").isin(*self.feed.rules) & ~col("load_id").isin(completed_ids)
        )
        results = []
        while (
            loads := pending.select("load_id", "channel")
            .sort("load_id")
            .take(loads_per_commit)
        ):
            results += self._commit(inbox, loads)
            if len(loads) < loads_per_commit:
                break
            pending = pending.filter(col("load_id") > loads[-1].load_id)
        return results

    def write_routed(self, log_spec: TableSpec, routed_df: DataFrame) -> dict[str, str]:
        """Write records once, partitioned by destination, and return each non-empty folder."""
        route_map = (
            _RETRY_DESTINATIONS if log_spec == self.feed.retry_log else _DESTINATIONS
        )
        destination = coalesce(
            *(
                when(col("route").isin(*routes), name)
                for name, routes in route_map.items()
            ),
            lit("dropped"),
        )
        routed_df = routed_df.withColumn("destination", destination)
        return self.store.write_split(log_spec, routed_df, "destination")

    def count_routes(
        self, loads: Sequence[Row | LoadResult], folders: Mapping[str, str]
    ) -> list[LoadResult]:
        """Build load results from the written folders, collecting one row per load and route."""
        route_counts = {load.load_id: {} for load in loads}
        truncations = Counter()
        paths = list(folders.values())
        records_df = self.store.read(self.feed.record_log, paths)
        counts_df = records_df.groupBy("load_id", "route").agg(
            count("*"), F.sum(size("cut_columns"))
        )
        for load_id, route, row_count, truncated_count in counts_df.collect():
            route_counts[load_id][route] = row_count
            truncations[load_id] += (
                0 if route == routing.BATCH_DUPLICATE else truncated_count
            )
        return [
            LoadResult(
                load_id,
                self.feed.name,
                load.channel,
                counts,
                truncations[load_id],
                paths,
            )
            for load, (load_id, counts) in zip(loads, route_counts.items(), strict=True)
        ]

    def publish(
        self,
        log_spec: TableSpec,
        folders: Mapping[str, str],
        results: Sequence[LoadResult],
    ) -> None:
        """Atomically commit written records to their tables and log, along with load results."""
        feed = self.feed
        tables = {
            "staging": feed.staging,
            "archive": feed.archive,
            "quarantine": feed.quarantine,
        }
        appends = {
            spec: [folders[name]] for name, spec in tables.items() if name in folders
        }
        self.store.commit(
            replace={LOAD_HISTORY: self.finished.extended(results)},
            append={**appends, log_spec: list(folders.values())},
            note={"loads": [result.load_id for result in results]},
        )

    def _commit(self, inbox: Inbox, loads: Sequence[Row]) -> list[LoadResult]:
        feed = self.feed
        channels = sorted({load.channel for load in loads})
        inbox = inbox.of_loads([load.load_id for load in loads])
        records_df = union_all(
            clean_records(
                inbox.arrivals(channel, feed.staging.data_columns), feed, channel
            )
            for channel in channels
        )
        with Scratch(self.store.spark) as scratch:
            staged_df = self.read(feed.staging)
            routed_df = routing.route_records(
                records_df, staged_df, feed, channels, scratch
            )
            folders = self.write_routed(feed.record_log, routed_df)
        results = self.count_routes(loads, folders)
        self.publish(feed.record_log, folders, results)
        for result in results:
            _log_load_result(result)
        return results


def _log_load_result(result: LoadResult) -> None:
    label = f"load {result.load_id} ({result.feed}, {result.channel})"
    level = logging.WARNING if result.outcome == "failed" else logging.INFO
    logger.log(level, "%s %s: %s", label, result.outcome, result.routes)
    if result.cut_values:
        logger.warning(
            "%s cut %d values; cut_warnings() lists them", label, result.cut_values
        )
