"""Assign a route (staged, archived, quarantined, etc.) to each cleaned record.

Loads are applied in ``load_id`` order, and each sees the rows staged by earlier loads. Running them
sequentially would scan the staging table once per load, so all loads are routed together: a route
depends only on the staged row for the key, earlier records with that key, and which loads fail.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.fingerprint import name_based_uuid
from tallyhouse.ingest.feeds import POSITION_COLUMNS, Feed, LoadRules
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.narrowing import prefilter_by_key, prefilter_by_any_key
from tallyhouse.operators.selection import get_first_per_key
from tallyhouse.sources.inbox import CSV
from tallyhouse.sources.scratch import Scratch

NEW = "new"  # Written to staging.
DUPLICATE = "duplicate"  # Identical to a staged row; archived.
COLLISION = "collision"  # Differs from the staged row with the same key; archived.
BATCH_DUPLICATE = "batch_duplicate"  # Duplicate key within a load; dropped.
REJECTED = "rejected"  # Has a value that is invalid for its column; quarantined.
CONFLICT = "conflict"  # Duplicate key or changed row that the load rules forbid; fails the load.
ROLLED_BACK = "rolled_back"  # Valid, but part of a failed load.
UNREADABLE = "unreadable"  # Payload that cannot be parsed into records; quarantined.
SUPERSEDED = (
    "overtaken"  # Retried after its key was staged with different values; quarantined.
)


def route_records(
    records_df: DataFrame,
    staged_df: DataFrame,
    feed: Feed,
    channels: Collection[str],
    scratch: Scratch,
) -> DataFrame:
    """Route the cleaned records from ``channels`` and return them in the feed's record log schema.

    The result reads tables in ``scratch``, so it must be written before ``scratch`` is closed.
    """
    observation = Observation()
    records_df = scratch.materialize(
        records_df.observe(observation, count("*").alias("rows"))
    )
    if feed.keyless:
        routed_df = _route_keyless(records_df, staged_df, observation.get["rows"])
    else:
        routed_df = _KeyedRouter(feed, channels).route(
            records_df, staged_df, observation.get["rows"], scratch
        )
    has_values = ~col("route").isin(BATCH_DUPLICATE, REJECTED, UNREADABLE)
    value_exprs = {
        name: when(has_values, col(name))
        for name in feed.staging.columns
        if name != "dv_load_timestamp"
    }
    return routed_df.withColumns(value_exprs).select(*feed.record_log.columns)


def find_staged_matches(
    staged_df: DataFrame,
    records_df: DataFrame,
    feed: Feed,
    by_hash: bool,
    row_count: int,
    scratch: Scratch,
) -> DataFrame:
    """Scan staging once for keys and hashes that may match the ``row_count`` incoming records."""
    join_keys = [feed.staging.key, ["md5_hash"]] if by_hash else [feed.staging.key]
    matches_df = prefilter_by_any_key(
        staged_df.select(*feed.staging.key, "md5_hash"),
        records_df,
        join_keys,
        row_count,
    )
    return scratch.materialize(matches_df) if by_hash else matches_df


def compare_with_staged(
    records_df: DataFrame, matches_df: DataFrame, feed: Feed, by_hash: bool
) -> DataFrame:
    """Join records, at most one per key and load, to the output of :func:`find_staged_matches`.

    * ``staged_hash`` is the hash of the staged row with the same key.
    * ``hash_staged`` is true if the record's hash is staged under any key; false unless ``by_hash``.
    """
    key_cols = list(feed.staging.key)
    is_key_match = col("matched_by") == 0
    hash_staged = lit(False)
    if by_hash:
        hash_matches_df = matches_df.filter(~is_key_match).select(
            "md5_hash", lit(True).alias("hash_staged")
        )
        records_df = records_df.join(hash_matches_df.distinct(), "md5_hash", "left")
        hash_staged = isnotnull("hash_staged")
    key_matches_df = matches_df.filter(is_key_match).select(
        *key_cols, col("md5_hash").alias("staged_hash")
    )
    return records_df.withColumn("hash_staged", hash_staged).join(
        key_matches_df, key_cols, "left"
    )


def _route_keyless(
    records_df: DataFrame, staged_df: DataFrame, row_count: int
) -> DataFrame:
    """Deduplicate visits by hash across loads. All copies in a hash's first load count as new."""
    staged_hashes_df = prefilter_by_key(
        staged_df, records_df, ["md5_hash"], row_count
    ).select("md5_hash")
    first_loads_df = (
        records_df.filter(~col("rejected"))
        .groupBy("md5_hash")
        .agg(F.min("load_id").alias("first_load"))
        .join(staged_hashes_df.distinct(), "md5_hash", "left_anti")
    )
    route = (
        when(col("rejected"), REJECTED)
        .when(col("first_load") == col("load_id"), NEW)
        .otherwise(DUPLICATE)
    )
    # Only visits with a new hash are staged, so this ID cannot collide with an existing staged ID.
    event_id = name_based_uuid(
        *POSITION_COLUMNS, "dv_load_timestamp", "md5_hash", "route"
    )
    routed_df = join_lookup(records_df, first_loads_df, "md5_hash").withColumn(
        "route", route
    )
    return routed_df.withColumns(
        {"event_id": event_id, "held_hash": lit(None).cast("string")}
    )


def _effective_staged_hash(failed_ids: Collection[int]) -> Column:
    """Return the hash staged for a candidate's key when its load runs, given the failed loads."""
    committed_versions = col("offers")
    if failed_ids:
        committed_versions = F.filter(
            committed_versions,
            lambda version: ~version["load_id"].isin(sorted(failed_ids)),
        )
    return coalesce("staged_hash", get(committed_versions, 0)["md5_hash"])


class _KeyedRouter:
    """Computes routes from keys and hashes only, then joins them to the full records by position.

    Records are first deduplicated by aggregation to one *candidate* per key and load, so later
    joins and windows are not skewed by hot keys.
    """

    def __init__(self, feed: Feed, channels: Collection[str]):
        def filter_channels(predicate: Callable[[LoadRules], bool]) -> list[str]:
            return [channel for channel in channels if predicate(feed.rules[channel])]

        self._feed = feed
        self._key = list(feed.staging.key)
        self._keeping_first = filter_channels(lambda rules: rules.keep_first)
        self._refusing_repeats = filter_channels(lambda rules: not rules.keep_first)
        self._refusing_changes = filter_channels(
            lambda rules: not rules.archive_changes
        )
        has_numeric_key = any(
            feed.staging.field(name).type != "string" for name in self._key
        )
        self._claims_by_spelling = has_numeric_key and bool(self._keeping_first)

    def route(
        self,
        records_df: DataFrame,
        staged_df: DataFrame,
        row_count: int,
        scratch: Scratch,
    ) -> DataFrame:
        # Rules that forbid changes detect duplicates by hash, regardless of key.
        by_hash = bool(self._refusing_changes)
        matches_df = find_staged_matches(
            staged_df, records_df, self._feed, by_hash, row_count, scratch
        )
        candidates_df = compare_with_staged(
            self._contenders(records_df), matches_df, self._feed, by_hash
        )
        candidates_df = self._with_offers(candidates_df)
        failed_ids = set()
        if self._refusing_repeats or self._refusing_changes:
            candidates_df = scratch.materialize(candidates_df)
            failed_ids = self._failed_loads(candidates_df)
        routes_df = candidates_df.select(
            *POSITION_COLUMNS,
            self._verdict(failed_ids).alias("verdict"),
            _effective_staged_hash(failed_ids).alias("held_hash"),
        )
        unparsed_route = when(col("channel") == CSV, REJECTED).otherwise(UNREADABLE)
        fallback_route = (
            when(col("record_no").isNull(), unparsed_route)
            .when(col("channel").isin(self._keeping_first), BATCH_DUPLICATE)
            .when(col("rejected"), REJECTED)
            .otherwise(CONFLICT)
        )
        joined_df = records_df.join(routes_df, list(POSITION_COLUMNS), "left")
        return joined_df.withColumn("route", coalesce("verdict", fallback_route))

    def _contenders(self, records_df: DataFrame) -> DataFrame:
        """Return the first record per key and load, with the key's record count as ``copies``.

        Under ``keep_first`` rules, the first record is selected even if it is rejected. Keys with a
        numeric column are deduplicated on raw text first, so ``1`` and ``1.0`` are only merged in
        a second step.
        """
        is_rejected = col("rejected")
        order_cols = ["source_id", "record_no"]
        is_eligible = col("channel").isin(self._keeping_first) | ~is_rejected
        eligible_df = records_df.filter(
            is_eligible & col("record_no").isNotNull()
        ).select(
            *POSITION_COLUMNS, "channel", *self._key, "raw_key", "md5_hash", "rejected"
        )
        count_expr = count("*")
        if self._claims_by_spelling:
            eligible_df = get_first_per_key(
                eligible_df, ["raw_key", "load_id"], order_cols, copies=count_expr
            )
            # A rejected record has no cleaned key, so use its source line as a placeholder.
            placeholder_key = when(is_rejected, col("source_id").cast("string"))
            eligible_df = eligible_df.withColumn(
                self._key[0], coalesce(placeholder_key, self._key[0])
            )
            dedup_cols = [*self._key, "load_id", "rejected"]
            count_expr = F.sum("copies")
        else:
            dedup_cols = [*self._key, "load_id"]
        return get_first_per_key(
            eligible_df.drop("raw_key"), dedup_cols, order_cols, copies=count_expr
        )

    def _with_offers(self, candidates_df: DataFrame) -> DataFrame:
        """Add ``offers``: the versions of each key that earlier loads will stage unless they fail."""
        hash_staged = col("hash_staged") & col("channel").isin(self._refusing_changes)
        would_stage = col("staged_hash").isNull() & ~hash_staged & ~col("rejected")
        prior_versions = collect_list(when(would_stage, struct("load_id", "md5_hash")))
        key_window = Window.partitionBy(*self._key).orderBy("load_id")
        return candidates_df.select(
            *(
                *POSITION_COLUMNS,
                "channel",
                "rejected",
                "copies",
                "md5_hash",
                "staged_hash",
            ),
            hash_staged.alias("hash_staged"),
            prior_versions.over(
                key_window.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("offers"),
        )

    def _verdict(self, failed_ids: Collection[int]) -> Column:
        """Return a candidate's route, assuming exactly the loads in ``failed_ids`` fail."""
        failed_ids, effective_hash = sorted(failed_ids), _effective_staged_hash(
            failed_ids
        )
        is_duplicate = col("hash_staged") | effective_hash.eqNullSafe(col("md5_hash"))
        is_change = effective_hash.isNotNull() & ~is_duplicate
        return (
            when(col("rejected"), REJECTED)
            .when(self._is_refused_repeat(), CONFLICT)
            .when(is_change & col("channel").isin(self._refusing_changes), CONFLICT)
            .when(col("load_id").isin(failed_ids), ROLLED_BACK)
            .when(is_duplicate, DUPLICATE)
            .when(is_change, COLLISION)
            .otherwise(NEW)
        )

    def _is_refused_repeat(self) -> Column:
        return (col("copies") > 1) & col("channel").isin(self._refusing_repeats)

    def _failed_loads(self, candidates_df: DataFrame) -> set[int]:
        """Return the IDs of loads that have a conflict once all earlier loads are resolved.

        A conflict with an earlier load's version no longer applies if that load also fails. Each
        pass therefore fails the loads with definite conflicts and the earliest conflicting load.
        Another pass is needed only if a later load differs from a prior version, since its outcome
        may have changed.
        """
        is_definite = self._is_refused_repeat() | col("staged_hash").isNotNull()
        may_conflict = col("channel").isin(self._refusing_changes) & exists(
            "offers", lambda version: version["md5_hash"] != col("md5_hash")
        )
        failed_ids: set[int] = set()
        while True:
            is_conflict = self._verdict(failed_ids) == CONFLICT
            loads = (
                candidates_df.filter(
                    ~col("rejected") & ~col("load_id").isin(sorted(failed_ids))
                )
                .groupBy("load_id")
                .agg(
                    bool_or(is_conflict).alias("conflicts"),
                    bool_or(is_conflict & is_definite).alias("certain"),
                    bool_or(may_conflict).alias("at_risk"),
                )
                .collect()
            )
            first_conflict_id = min(
                (load.load_id for load in loads if load.conflicts), default=None
            )
            if first_conflict_id is None:
                return failed_ids
            failed_ids |= {
                first_conflict_id,
                *(load.load_id for load in loads if load.certain),
            }
            unresolved_loads = (
                load
                for load in loads
                if load.load_id > first_conflict_id and not load.certain
            )
            if not any(load.at_risk for load in unresolved_loads):
                return failed_ids
