"""Data quality checks for the staging tables and the warehouse tables derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    length,
    lit,
    struct,
    substring,
    try_divide,
    when,
)

from tallyhouse import schema
from tallyhouse.functions.fingerprint import row_fingerprint
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_blank
from tallyhouse.functions.times import (
    iso_timestamp_error,
    parse_us_timestamp,
    us_timestamp_error,
)
from tallyhouse.operators.constraints import find_foreign_key_violations
from tallyhouse.operators.frames import (
    create_literal_df,
    union_all,
    with_non_null_column,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.schema import FACT_SALES, KEYED_STAGING, Field, TableSpec
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.star import derive_table

# (child, parent) pairs of staging tables, where the child references the parent's primary key.
STAGING_RELATIONSHIPS = (
    (schema.STAGE_ORDERS, schema.STAGE_USERS),
    (schema.STAGE_ORDER_ITEMS, schema.STAGE_ORDERS),
    (schema.STAGE_ORDER_ITEMS, schema.STAGE_PRODUCTS),
    (schema.STAGE_ORDER_ITEMS, schema.STAGE_SELLERS),
    (schema.STAGE_PAYMENTS, schema.STAGE_ORDERS),
    (schema.STAGE_FEEDBACK, schema.STAGE_ORDERS),
)


def find_stale_fingerprints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the staged rows whose stored hash differs from their recomputed fingerprint."""
    id_col, *sequence_cols = spec.key
    hashed_df = df.withColumn("computed_hash", row_fingerprint(spec))
    return hashed_df.filter(~col("md5_hash").eqNullSafe(col("computed_hash"))).select(
        lit(spec.name).alias("table_name"),
        col(id_col).alias("row_id"),
        (col(*sequence_cols) if sequence_cols else lit(None).cast("int")).alias(
            "row_sequence"
        ),
        col("md5_hash").alias("stored_hash"),
        "computed_hash",
    )


def profile_columns(tables: dict[TableSpec, DataFrame]) -> DataFrame:
    """Compute row, null, blank and exact distinct counts, plus min and max, per data column.

    For string columns, min and max are lengths. Each table is scanned once, and identical values
    are pre-aggregated before the first shuffle.
    """
    columns = [(spec, field) for spec in tables for field in spec.data_fields]

    def build_value_struct(spec: TableSpec, field: Field) -> Column:
        value, null_value = col(field.name), lit(None)
        text, number = (
            (value, null_value) if field.type == "string" else (null_value, value)
        )
        return struct(
            lit(columns.index((spec, field))).alias("column_no"),
            text.cast("string").alias("text"),
            number.cast("bigint").alias("number"),
        )

    unpivoted_df = union_all(
        df.select(
            inline(
                array(*(build_value_struct(spec, field) for field in spec.data_fields))
            )
        )
        for spec, df in tables.items()
    )
    value_or_length = coalesce("number", length("text"))
    frequency = col("count")
    profile = (
        unpivoted_df.groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value_or_length.isNull(), frequency)).alias("null_count"),
            F.sum(when(is_blank(col("text")), frequency)).alias("blank_count"),
            count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("smallest"),
            F.max(value_or_length).alias("largest"),
        )
    )
    column_lookup = create_literal_df(
        unpivoted_df.sparkSession,
        [(index, spec.name, field.name) for index, (spec, field) in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    count_cols = ["row_count", "null_count", "blank_count", "distinct_count"]
    return (
        column_lookup.join(profile, "column_no", "left")
        .fillna(0, count_cols)
        .drop("column_no")
    )


def find_dropped_rows(
    orders: DataFrame, items: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Return the staged orders, items and feedback excluded from the warehouse, with reasons."""

    def select_dropped(df: DataFrame, spec: TableSpec, reason: Column) -> DataFrame:
        id_col, *sequence_cols = spec.key
        return with_non_null_column(df, "reason", reason).select(
            lit(spec.name).alias("table_name"),
            col(id_col).alias("row_id"),
            (col(*sequence_cols) if sequence_cols else lit(None).cast("int")).alias(
                "line_number"
            ),
            "reason",
        )

    has_valid_date = col("is_dated")
    order_date_flags = orders.select(
        "order_id", parse_us_timestamp("order_date").isNotNull().alias("is_dated")
    )
    item_reason = when(has_valid_date.isNull(), "no_order").when(
        ~has_valid_date, "order_dropped"
    )
    feedback_reason = coalesce(
        iso_timestamp_error("feedback_form_sent_date"),
        iso_timestamp_error("feedback_answer_date"),
    )
    return union_all(
        [
            select_dropped(
                orders, schema.STAGE_ORDERS, us_timestamp_error("order_date")
            ),
            select_dropped(
                join_lookup(items, order_date_flags, "order_id"),
                schema.STAGE_ORDER_ITEMS,
                item_reason,
            ),
            select_dropped(feedback, schema.STAGE_FEEDBACK, feedback_reason),
        ]
    )


def compute_arrival_lags(tables: Tables) -> DataFrame:
    """Summarise how long after their child rows parent rows arrive, per staging relationship.

    Lag is measured in days between load timestamps. Child rows are aggregated by join key and
    load timestamp before the join.
    """
    timestamp_col = "dv_load_timestamp"
    row_count = col("rows")
    lag_days = col("wait_days")

    def parse_load_date(column: str) -> Column:
        return substring(column, 1, 10).try_cast("date")

    def compute_lags(child: TableSpec, parent: TableSpec) -> DataFrame:
        (join_key,) = parent.key
        child_counts = (
            tables.read(child)
            .dropna(subset=join_key)
            .groupBy(join_key, timestamp_col)
            .count()
        )
        parents = tables.read(parent).select(
            join_key, col(timestamp_col).alias("parent_stamp")
        )
        return join_lookup(child_counts, parents, join_key).select(
            lit(child.name).alias("table_name"),
            lit(parent.name).alias("parent_table"),
            col("count").alias("rows"),
            col("parent_stamp").isNull().alias("is_waiting"),
            datediff(
                parse_load_date("parent_stamp"), parse_load_date(timestamp_col)
            ).alias("wait_days"),
        )

    delayed_count = total(when(lag_days > 0, row_count))
    return (
        union_all(
            compute_lags(child, parent) for child, parent in STAGING_RELATIONSHIPS
        )
        .groupBy("table_name", "parent_table")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(when(col("is_waiting"), row_count)).alias("still_waiting"),
            delayed_count.alias("waited"),
            try_divide(
                F.sum(when(lag_days > 0, lag_days * row_count)), delayed_count
            ).alias("mean_wait_days"),
            F.max(when(lag_days > 0, lag_days)).alias("max_wait_days"),
        )
    )


def late_arriving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and lag of late-arriving orders, products, users and sellers.

    This helps distinguish orphan rows that a later load will resolve from permanent orphans.
    """
    return compute_arrival_lags(Tables(spark, data_dir))


def fingerprint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose stale hash would cause false positives in change detection."""
    tables = Tables(spark, data_dir)
    return union_all(
        find_stale_fingerprints(tables.read(spec), spec) for spec in KEYED_STAGING
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every data column of the staging tables that feed the star schema."""
    tables = Tables(spark, data_dir)
    return profile_columns({spec: tables.read(spec) for spec in KEYED_STAGING})


def rebuild_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows that a warehouse rebuild drops, with the reason for each."""
    tables = Tables(spark, data_dir)
    return find_dropped_rows(tables.orders, tables.items, tables.feedback)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales lines that would violate a foreign key, without rebuilding the warehouse."""
    staging = Tables(spark, data_dir)
    key_cols = dict.fromkeys(
        [*FACT_SALES.key, *(key.column for key in FACT_SALES.foreign_keys)]
    )
    sales = materialize(derive_table(FACT_SALES.name, staging).select(*key_cols))
    parents = {
        key.parent: derive_table(key.parent, staging) for key in FACT_SALES.foreign_keys
    }
    return find_foreign_key_violations(sales, FACT_SALES, parents)
