"""Recover failed loads by retrying without conflicting records or reloading corrected input."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, struct, to_json, when

from tallyhouse.ingest import routing
from tallyhouse.ingest.feeds import Feed
from tallyhouse.ingest.history import LOAD_HISTORY, LoadResult
from tallyhouse.ingest.loader import LOADS_PER_COMMIT, FeedLoader
from tallyhouse.sources.inbox import generate_load_timestamps
from tallyhouse.sources.scratch import Scratch


def retry_loads(
    loader: FeedLoader,
    load_ids: Collection[int] | None = None,
    now: datetime | None = None,
) -> None:
    """Stage the valid records of the given failed loads (default: all) in ``load_id`` order.

    Records are routed against the current staging table. Load timestamps start at ``now`` and
    advance one microsecond per load. Conflicts, and records whose key has since been staged with
    different values, are quarantined. All retried records are written to the retry log. This is
    idempotent: each load is retried only once, and repeat calls write nothing.
    """
    pending = [
        load for load in _get_failed_loads(loader, load_ids) if load.retried is None
    ]
    load_ts = dict(
        zip(
            (load.load_id for load in pending),
            generate_load_timestamps(now),
            strict=False,
        )
    )
    for start in range(0, len(pending), LOADS_PER_COMMIT):
        loads = pending[start : start + LOADS_PER_COMMIT]
        with Scratch(loader.store.spark) as scratch:
            routed_df = _reroute_records(loader, loads, load_ts, scratch)
            folders = loader.write_routed(loader.feed.retry_log, routed_df)
        retry_results = loader.count_routes(loads, folders)
        results = [
            replace(load, folders=load.folders + retry.folders, retried=retry.routes)
            for load, retry in zip(loads, retry_results, strict=True)
        ]
        loader.publish(loader.feed.retry_log, folders, results)


def reset_failed_loads(loader: FeedLoader, load_ids: Collection[int]) -> None:
    """Remove any failed loads in ``load_ids`` from the history so the next run re-ingests them.

    Their rows are deleted from the logs and quarantine. Rows staged or archived by a retry remain.
    """
    loads = _get_failed_loads(loader, load_ids)
    feed = loader.feed
    store = loader.store
    if not loads:
        return
    is_retained = ~col("load_id").isin([load.load_id for load in loads])
    retained_loads = [load for load in loader.history() if load not in loads]
    unaffected_folders = _get_load_folders(retained_loads) - _get_load_folders(loads)
    tables = {LOAD_HISTORY: [loader.finished.written(retained_loads)]}
    for spec in (feed.record_log, feed.retry_log, feed.quarantine):
        if stale := [
            folder for folder in store.folders(spec) if folder not in unaffected_folders
        ]:
            reused = [
                folder for folder in store.folders(spec) if folder in unaffected_folders
            ]
            tables[spec] = [
                *reused,
                store.write(spec, store.read(spec, stale).filter(is_retained)),
            ]
    store.commit(replace=tables, note={"reopened": [load.load_id for load in loads]})


def _get_failed_loads(
    loader: FeedLoader, load_ids: Collection[int] | None
) -> list[LoadResult]:
    failed = (load for load in loader.history() if load.outcome == "failed")
    return [load for load in failed if load_ids is None or load.load_id in load_ids]


def _get_load_folders(loads: Sequence[LoadResult]) -> set[str]:
    return {folder for load in loads for folder in load.folders}


def _reroute_records(
    loader: FeedLoader,
    loads: Sequence[LoadResult],
    load_ts: Mapping[int, str],
    scratch: Scratch,
) -> DataFrame:
    feed, route = loader.feed, col("route")
    folders = _get_load_folders(loads)
    log_df = loader.read(feed.record_log)
    if folders <= set(loader.store.folders(feed.record_log)):
        log_df = loader.store.read(feed.record_log, list(folders))
    load_ids = [load.load_id for load in loads]
    retry_ts = coalesce(
        *(when(col("load_id") == id_, load_ts[id_]) for id_ in load_ids)
    )
    log_df = log_df.filter(col("load_id").isin(load_ids)).withColumn(
        "dv_load_timestamp", retry_ts
    )

    valid_df = log_df.filter(route == routing.ROLLED_BACK)
    row_count = sum(load.routes.get(routing.ROLLED_BACK, 0) for load in loads)
    staged_df = routing.find_staged_matches(
        loader.read(feed.staging), valid_df, feed, True, row_count, scratch
    )
    routed_df = _route_valid_records(
        routing.compare_with_staged(valid_df, staged_df, feed, True), feed
    )
    routed_df = routed_df.select(*log_df.columns).union(
        log_df.filter(route == routing.CONFLICT)
    )
    row_json = to_json(struct(*feed.staging.data_columns))
    is_quarantined = route.isin(routing.CONFLICT, routing.SUPERSEDED)
    return routed_df.withColumn(
        "original", when(is_quarantined, coalesce("original", row_json))
    )


def _route_valid_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Route valid records as new, duplicate or superseded.

    Each key has at most one valid record per load, so hot keys cannot skew the window.
    """
    prior_loads = Window.partitionBy(*feed.staging.key).orderBy("load_id")
    prior_loads = prior_loads.rowsBetween(Window.unboundedPreceding, -1)
    first_new_hash = first(when(~col("hash_staged"), col("md5_hash")), ignorenulls=True)
    existing_hash = col("held_hash")
    route = (
        when(col("hash_staged") | (existing_hash == col("md5_hash")), routing.DUPLICATE)
        .when(existing_hash.isNotNull(), routing.SUPERSEDED)
        .otherwise(routing.NEW)
    )
    df = df.withColumn(
        "held_hash", coalesce("staged_hash", first_new_hash.over(prior_loads))
    )
    return df.withColumn("route", route)
