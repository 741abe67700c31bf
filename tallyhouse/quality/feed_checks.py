"""Data quality checks that detect problems in pending feeds without modifying or loading them."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    from_json,
    inline,
    length,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from tallyhouse.functions.numbers import whole_integer
from tallyhouse.functions.text import matching_column_names
from tallyhouse.ingest import feeds
from tallyhouse.ingest.cleaning import clean_value, is_cast_failure
from tallyhouse.ingest.feeds import (
    FEEDS,
    KEYED_FEEDS,
    POSITION_COLUMNS,
    Feed,
    LoadRules,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.selection import get_first_per_key
from tallyhouse.schema import Field, TableSpec, make_fields, text
from tallyhouse.sources.csv_text import parse_header, split_cells
from tallyhouse.sources.inbox import CHANNELS, CSV, JSON, Inbox
from tallyhouse.sources.json_text import with_parsed_objects
from tallyhouse.sources.store import publish
from tallyhouse.sources.tables import Tables

CONVERSION_QUARANTINE = TableSpec(
    "conversion_quarantine",
    (
        *make_fields("bigint", "line_id", "load_id"),
        text("feed"),
        Field("failed_columns", "array<string>"),
        text("original_line"),
    ),
    key=("line_id",),
)


def _names_by_feed(get_names: Callable[[Feed], Sequence[str]]) -> Column:
    """Look up the column names for each row's ``feed``, so a single scan covers all feeds."""
    mapping_json = json.dumps({name: get_names(feed) for name, feed in FEEDS.items()})
    return from_json(lit(mapping_json), "map<string,array<string>>")[col("feed")]


def detect_schema_drift(inbox: Inbox) -> DataFrame:
    """Return the record count, malformed count, and missing and extra columns for each load.

    A CSV record is malformed if its field count differs from its header's. A JSON payload is
    malformed if it is not an array of objects. A column is missing if any header or object in the
    load omits it.
    """
    inbox = inbox.of_feeds(*FEEDS)
    schema_summary_df = _merge_schema_summaries(
        union_all([_summarize_csv_schemas(inbox), _summarize_json_schemas(inbox)])
    )
    expected_columns = _names_by_feed(lambda feed: feed.staging.data_columns)
    common_columns, observed_columns = (
        coalesce(name, expected_columns) for name in ("always_sent", "ever_sent")
    )
    return (
        inbox.loads.join(schema_summary_df, "load_id", "left")
        .fillna(0, ["records", "malformed"])
        .select(
            *("load_id", "feed", "channel", "records", "malformed"),
            sort_array(array_except(expected_columns, common_columns)).alias(
                "missing_columns"
            ),
            sort_array(array_except(observed_columns, expected_columns)).alias(
                "extra_columns"
            ),
        )
    )


def _summarize_csv_schemas(inbox: Inbox) -> DataFrame:
    """Return each CSV header's column ``names`` with its ``records`` and ``malformed`` counts."""
    line_text = col("line_text")
    line_count = col("lines")
    join_keys = [name for name in inbox.headers.columns if name in inbox.lines.columns]
    field_counts_df = (
        inbox.lines.filter(line_text != "")
        .groupBy(*join_keys, size(split_cells(line_text)).alias("cells"))
        .agg(count("*").alias("lines"))
    )
    return (
        inbox.headers.select(
            *join_keys, parse_header(col("header_line")).alias("names")
        )
        .join(field_counts_df, join_keys, "left")
        .groupBy(*join_keys, "names")
        .agg(
            F.sum(line_count).alias("records"),
            F.sum(when(col("cells") != size("names"), line_count)).alias("malformed"),
        )
    )


def _summarize_json_schemas(inbox: Inbox) -> DataFrame:
    """Return ``records`` and ``malformed`` counts per load and list of JSON field ``names``.

    Payloads without records are grouped under null ``names``.
    """
    return (
        with_parsed_objects(inbox.json_payloads())
        .select("load_id", "unreadable", explode_outer("objects").alias("record"))
        .groupBy("load_id", map_keys("record").alias("names"))
        .agg(
            count("record").alias("records"), count_if("unreadable").alias("malformed")
        )
    )


def _merge_schema_summaries(summaries_df: DataFrame) -> DataFrame:
    """Return each load's totals and the intersection and union of its schemas' column names."""
    # Append a null sentinel to every schema so that the null group holds the load's totals.
    names_with_sentinel = array_append(
        array_distinct("names"), lit(None).cast("string")
    )
    column_stats_df = (
        summaries_df.withColumn("name", explode_outer(names_with_sentinel))
        .groupBy("load_id", "name")
        .agg(
            count("names").alias("layouts"),
            F.sum("records").alias("records"),
            F.sum("malformed").alias("malformed"),
        )
    )
    column_entry = when(col("name").isNotNull(), struct("name", "layouts"))
    load_stats_df = column_stats_df.groupBy("load_id").agg(
        *(
            F.max(metric).alias(metric)
            for metric in ("layouts", "records", "malformed")
        ),
        collect_list(column_entry).alias("sent"),
    )
    common_entries = F.filter("sent", lambda entry: entry["layouts"] == col("layouts"))
    return load_stats_df.withColumns(
        {
            "always_sent": when(col("layouts") > 0, common_entries["name"]),
            "ever_sent": col("sent.name"),
        }
    )


def find_null_or_duplicate_keys(inbox: Inbox) -> DataFrame:
    """Return the raw keys that contain a null or are duplicated within a load."""
    inbox = inbox.of_feeds(*(feed.name for feed in KEYED_FEEDS))
    key_names = _names_by_feed(lambda feed: feed.staging.key)
    key_aliases = ["key_1", "key_2"]
    key_counts_df = (
        union_all(
            inbox.records(channel, key_aliases, wanted=key_names)
            for channel in CHANNELS
        )
        .groupBy("load_id", "feed", *key_aliases)
        .agg(count("*").alias("records"))
    )
    has_null = col("key_1").isNull() | (col("key_2").isNull() & (size(key_names) == 2))
    return key_counts_df.filter(has_null | (col("records") > 1)).select(
        *("load_id", "feed", *key_aliases),
        when(has_null, "null_key").otherwise("repeated").alias("problem"),
        "records",
    )


def _check_first_record_per_key(
    inbox: Inbox, checks: Sequence[tuple[Feed, Column]]
) -> DataFrame:
    """Return each feed's non-null check results for the first CSV record per load and raw key."""
    checked_df = union_all(
        inbox.of_feeds(feed.name)
        .records(CSV, feed.staging.data_columns)
        .select(
            *("load_id", "feed", col("source_id").alias("line_id")),
            array(*feed.staging.key).alias("raw_key"),
            check.alias("finding"),
        )
        for feed, check in checks
    )
    deduplicated_df = get_first_per_key(checked_df, ["load_id", "raw_key"], ["line_id"])
    return deduplicated_df.filter(col("finding").isNotNull())


def find_conversion_failures(inbox: Inbox, selected_feeds: Sequence[Feed]) -> DataFrame:
    """Return quarantine rows for CSV records with numeric values that fail to cast."""

    def has_cast_failure(field: Field, rules: LoadRules) -> Column:
        raw_value = col(field.name)
        return is_cast_failure(raw_value, clean_value(raw_value, field, rules), rules)

    def build_check(feed: Feed) -> Column:
        numeric_fields = [
            field for field in feed.staging.data_fields if field.type != "string"
        ]
        failed_columns = matching_column_names(
            {
                field.name: has_cast_failure(field, feed.rules[CSV])
                for field in numeric_fields
            }
        )
        original_line = col("sent_text").alias("original_line")
        details = struct(failed_columns.alias("failed_columns"), original_line)
        return when(size(failed_columns) > 0, details)

    findings_df = _check_first_record_per_key(
        inbox, [(feed, build_check(feed)) for feed in selected_feeds]
    )
    return findings_df.select("line_id", "load_id", "feed", "finding.*")


def cut_values(inbox: Inbox, selected_feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per CSV value that exceeds its column width, with the truncated value."""

    def build_warning(field: Field) -> Column:
        details = struct(
            lit(field.name).alias("column_name"),
            col("feed"),
            length(field.name).alias("original_length"),
            lit(field.width).alias("max_length"),
            substring(field.name, 1, field.width).alias("kept_value"),
        )
        return when(length(field.name) > field.width, details)

    def build_check(feed: Feed) -> Column:
        warnings = [
            build_warning(field) for field in feed.staging.data_fields if field.width
        ]
        return when(coalesce(*warnings).isNotNull(), array(*warnings))

    findings_df = _check_first_record_per_key(
        inbox, [(feed, build_check(feed)) for feed in selected_feeds]
    )
    return findings_df.select("line_id", inline(array_compact("finding")))


def compare_channels(inbox: Inbox, feed: Feed) -> DataFrame:
    """Compare the first record per key between a feed's CSV files and API payloads.

    Integers are compared by value, so ``04`` equals 4; all other fields are compared as strings.
    """
    spec = feed.staging
    key_columns = list(spec.key)
    value_fields = [
        field for field in spec.data_fields if field.name not in key_columns
    ]

    def normalize_value(field: Field) -> Column:
        raw_value = col(field.name)
        normalized_int = coalesce(whole_integer(raw_value).cast("string"), raw_value)
        return (normalized_int if field.type == "int" else raw_value).alias(field.name)

    def get_first_records(channel: str) -> DataFrame:
        records_df = (
            inbox.of_feeds(feed.name)
            .records(channel, spec.data_columns)
            .dropna(subset=key_columns)
        )
        values = struct(*map(normalize_value, value_fields)).alias(channel)
        return get_first_per_key(
            records_df.select(*key_columns, *POSITION_COLUMNS, values),
            key_columns,
            POSITION_COLUMNS,
        ).drop(*POSITION_COLUMNS)

    csv_record, json_record = col(CSV), col(JSON)
    in_both_channels = csv_record.isNotNull() & json_record.isNotNull()
    mismatch_conditions = {
        field.name: in_both_channels
        & ~csv_record[field.name].eqNullSafe(json_record[field.name])
        for field in value_fields
    }
    status = (
        when(json_record.isNull(), "csv_only")
        .when(csv_record.isNull(), "json_only")
        .when(size("differing_columns") > 0, "different")
        .otherwise("same")
    )
    return (
        get_first_records(CSV)
        .join(get_first_records(JSON), key_columns, "full")
        .withColumn("differing_columns", matching_column_names(mismatch_conditions))
        .select(*key_columns, status.alias("status"), "differing_columns")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pending loads with their expected schemas and detect empty or malformed loads."""
    return detect_schema_drift(Inbox.from_tables(Tables(spark, data_dir)))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys within each pending load."""
    return find_null_or_duplicate_keys(Inbox.from_tables(Tables(spark, data_dir)))


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return product, order item and payment records that fail numeric casts."""
    inbox = Inbox.from_tables(Tables(spark, data_dir), [CSV])
    failures_df = find_conversion_failures(
        inbox, [feeds.PRODUCTS, feeds.ORDER_ITEMS, feeds.PAYMENTS]
    )
    return publish(CONVERSION_QUARANTINE, failures_df, output_dir)


def truncation_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that will be truncated on load, for feeds with truncation enabled."""
    inbox = Inbox.from_tables(Tables(spark, data_dir), [CSV])
    return cut_values(
        inbox, [feed for feed in FEEDS.values() if feed.rules[CSV].cut_text]
    )


def reconcile_feedback_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the CSV files and the API deliver the same feedback records."""
    return compare_channels(Inbox.from_tables(Tables(spark, data_dir)), feeds.FEEDBACK)
