"""Jobs that diagnose load errors for reporting to data providers, and retry failed loads.

Each job first runs the feeds' pending loads. If ``output_dir`` is already up to date, it only reads
the results those loads recorded.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.text import matching_column_names
from tallyhouse.ingest import routing
from tallyhouse.ingest.feeds import FEEDS, KEYED_FEEDS, Feed
from tallyhouse.ingest.loader import FeedLoader
from tallyhouse.ingest.recovery import retry_loads
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.narrowing import prefilter_by_key
from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.plans.loads import run_pending_loads
from tallyhouse.sources.inbox import CHANNELS
from tallyhouse.sources.scratch import resolve_output_root

# Only feeds with a key can have conflicts.
_KEYED_FEED_NAMES = tuple(feed.name for feed in KEYED_FEEDS)


def explain_conflicts(loader: FeedLoader) -> DataFrame:
    """Return each record that failed a load, with the columns that differ from the staged row.

    ``cause`` is the first that applies: ``repeated_key`` (duplicate key within the load),
    ``changed_row``, or ``stale_hash`` (the record equals the staged row, but the stored hash does
    not match that row's contents). Rows staged after the load are excluded from the comparison.
    """
    spec = loader.feed.staging
    key_columns = list(spec.key)
    conflicts_df = loader.read(loader.feed.record_log).filter(
        col("route") == routing.CONFLICT
    )
    conflict_count = sum(
        load.routes.get(routing.CONFLICT, 0) for load in loader.history()
    )
    key_stats_df = conflicts_df.groupBy(*key_columns, "load_id").agg(
        count("*").alias("copies"), bool_or(isnotnull("held_hash")).alias("was_staged")
    )
    staged_df = prefilter_by_key(
        loader.read(spec), conflicts_df, key_columns, conflict_count
    )
    staged_df = staged_df.select(
        *key_columns, struct(*spec.data_columns).alias("staged")
    )
    comparison_df = join_lookup(
        conflicts_df,
        key_stats_df.join(staged_df, key_columns, "left"),
        [*key_columns, "load_id"],
    )

    change_conditions = {
        name: col("was_staged") & ~col("staged")[name].eqNullSafe(col(name))
        for name in spec.data_columns
    }
    cause = (
        when(col("copies") > 1, "repeated_key")
        .when(size("changed_columns") > 0, "changed_row")
        .otherwise("stale_hash")
    )
    comparison_df = comparison_df.withColumn(
        "changed_columns", matching_column_names(change_conditions)
    )
    return comparison_df.select(
        *_record_locator_columns(loader.feed), cause.alias("cause"), "changed_columns"
    )


def count_column_faults(loader: FeedLoader) -> DataFrame:
    """Count ``rejected`` records and truncated (``cut``) values per load and column."""
    columns_by_fault = create_map(
        lit("rejected"), "failed_columns", lit("cut"), "cut_columns"
    )
    return (
        loader.read(loader.feed.record_log)
        .filter(col("route") != routing.BATCH_DUPLICATE)
        .select("load_id", "channel", explode(columns_by_fault).alias("fault", "names"))
        .withColumn("column_name", explode("names"))
        .groupBy(
            "load_id", lit(loader.feed.name).alias("feed"), "channel", "column_name"
        )
        .agg(
            *(
                count_if(col("fault") == fault).alias(fault)
                for fault in ("rejected", "cut")
            )
        )
    )


def get_retried_records(loader: FeedLoader) -> DataFrame:
    """Return each retried record with its route, its hash and its key's current staged hash."""
    key_columns = list(loader.feed.staging.key)
    retried_df = loader.read(loader.feed.retry_log)
    retried_count = sum(
        sum(load.retried.values()) for load in loader.history() if load.retried
    )
    staged_df = prefilter_by_key(
        loader.read(loader.feed.staging), retried_df, key_columns, retried_count
    )
    joined_df = join_lookup(
        retried_df,
        staged_df.select(*key_columns, col("md5_hash").alias("staged_hash")),
        key_columns,
    )
    return joined_df.select(
        *_record_locator_columns(loader.feed), "route", "md5_hash", "staged_hash"
    )


def load_conflicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = _KEYED_FEED_NAMES,
) -> DataFrame:
    """Report the records that caused loads to fail, with the cause of each conflict."""
    return _load_and_report(spark, data_dir, output_dir, feeds, explain_conflicts)


def load_faults_by_column(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Report rejection and truncation counts by feed, load and column."""
    return _load_and_report(spark, data_dir, output_dir, feeds, count_column_faults)


def retry_failed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_ids: Sequence[int] | None = None,
    feeds: Sequence[str] = _KEYED_FEED_NAMES,
) -> DataFrame:
    """Retry all or selected failed loads, excluding conflicts, and return the retried records."""

    def retry_and_report(loader: FeedLoader) -> DataFrame:
        retry_loads(loader, load_ids)
        return get_retried_records(loader)

    return _load_and_report(spark, data_dir, output_dir, feeds, retry_and_report)


def _load_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feeds: Sequence[str],
    build_report: Callable[[FeedLoader], DataFrame],
) -> DataFrame:
    root = resolve_output_root(spark, output_dir)

    def process_feed(feed_name: str) -> DataFrame:
        return build_report(
            run_pending_loads(spark, data_dir, root, FEEDS[feed_name], CHANNELS)
        )

    return union_all(run_in_parallel(spark, process_feed, feeds))


def _record_locator_columns(feed: Feed) -> list[Column | str]:
    """Return columns for a record's load, position and key (ID and optional sequence number)."""
    row_id, *sequence_columns = map(col, feed.staging.key)
    return [
        *("load_id", lit(feed.name).alias("feed"), "channel", "source_id", "record_no"),
        row_id.alias("row_id"),
        coalesce(*sequence_columns, lit(None)).cast("int").alias("row_sequence"),
    ]
