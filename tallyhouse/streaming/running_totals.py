"""Streaming aggregations of orders, payments and re-sent orders.

Rows can arrive years late and must still count, so there are no watermarks and state never expires.
Each job stores its checkpoint and table under ``output_dir``. Rerunning it with the same directory
processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    make_dt_interval,
    max_by,
    minute,
    nvl,
)

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import underscores_to_spaces
from tallyhouse.operators.selection import get_last_per_key
from tallyhouse.reports.key_questions import with_payment_percentage
from tallyhouse.schema import (
    ORDER_ARCHIVE,
    STAGE_ORDERS,
    STAGE_PAYMENTS,
    Field,
    TableSpec,
    make_fields,
    text,
)
from tallyhouse.sources.scratch import Scratch, resolve_output_root
from tallyhouse.sources.store import TableFolders, TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.streaming.sinks import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_stream,
    write_stream_to_store,
)
from tallyhouse.warehouse.views import get_dated_orders

HOURLY_ORDERS = TableSpec(
    "hourly_orders",
    (
        Field("hour_start", "timestamp_ntz"),
        *make_fields("bigint", "order_count", "buyers"),
    ),
    key=("hour_start",),
)
LIVE_PAYMENT_MIX = TableSpec(
    "live_payment_mix",
    (
        text("PaymentType"),
        *make_fields("bigint", "NumberOfPayments", "TotalValue"),
        Field("PercentageOfTotal", "decimal(5,2)"),
    ),
    key=("PaymentType",),
)
ORDER_STATUS = TableSpec(
    "order_status",
    (
        *make_fields("string", "order_id", "order_status", "delivered_date"),
        Field("copies", "bigint"),
        *make_fields("string", "first_seen", "last_seen"),
    ),
    key=("order_id",),
)


def compute_hourly_updates(orders: DataFrame) -> DataFrame:
    """Compute updates that set an hour's running ``order_count`` or increment its ``buyers``.

    Streaming queries do not support distinct counts, and collecting buyers into a set would bloat a
    single state row. State is instead kept per hour and per (hour, buyer). A buyer is new to an
    hour if first and last seen in the same micro-batch. This is detected with
    ``current_timestamp``, which is constant within a batch.
    """
    minute_offset = make_dt_interval(mins=minute("ordered_at"))
    rollup_key, buyer = lit(""), col("buyer")
    is_new_buyer = F.min("seen_at") == F.max("seen_at")
    return (
        get_dated_orders(orders)
        .select(
            (col("ordered_at") - minute_offset).alias("hour_start"),
            explode(
                array_distinct(array(rollup_key, nvl("user_name", rollup_key)))
            ).alias("buyer"),
            current_timestamp().alias("seen_at"),
        )
        .groupBy("hour_start", "buyer")
        .agg(
            count_if(buyer == rollup_key).alias("order_count"),
            ((buyer != rollup_key) & is_new_buyer).cast("bigint").alias("buyers"),
        )
    )


def merge_hours(changes: DataFrame) -> DataFrame:
    """Merge :func:`compute_hourly_updates` output and any existing totals into one row per hour."""
    return changes.groupBy("hour_start").agg(
        F.max("order_count").alias("order_count"), F.sum("buyers").alias("buyers")
    )


def compute_payment_totals(payments: DataFrame) -> DataFrame:
    """Compute the payment count and total value for each payment type."""
    return payments.groupBy(
        underscores_to_spaces("payment_type").alias("PaymentType")
    ).agg(
        count("*").alias("NumberOfPayments"), total("payment_value").alias("TotalValue")
    )


def get_latest_status(order_versions: DataFrame) -> DataFrame:
    """Return each order's latest status, version count, and first and last load timestamps."""
    timestamp_col = "dv_load_timestamp"
    return order_versions.groupBy("order_id").agg(
        max_by("order_status", timestamp_col).alias("order_status"),
        max_by("delivered_date", timestamp_col).alias("delivered_date"),
        count("*").alias("copies"),
        F.min(timestamp_col).alias("first_seen"),
        F.max(timestamp_col).alias("last_seen"),
    )


def merge_statuses(versions: DataFrame) -> DataFrame:
    """Deduplicate :func:`get_latest_status` rows by order, keeping the highest ``copies`` count."""
    return get_last_per_key(versions, ORDER_STATUS.key, ["copies"])


def stream_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly order and buyer counts for staffing, including late-arriving orders."""
    orders = Tables(spark, data_dir).stream(STAGE_ORDERS, pace.files_per_batch)
    store = TableStore(
        spark, resolve_output_root(spark, output_dir), HOURLY_ORDERS.name
    )
    return merge_stream(
        compute_hourly_updates(orders), store, HOURLY_ORDERS, merge_hours, pace
    )


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the latest status of re-sent orders, whose archived versions arrive out of order."""
    order_versions = Tables(spark, data_dir).stream(ORDER_ARCHIVE, pace.files_per_batch)
    store = TableStore(spark, resolve_output_root(spark, output_dir), ORDER_STATUS.name)
    return merge_stream(
        get_latest_status(order_versions), store, ORDER_STATUS, merge_statuses, pace
    )


def stream_payment_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain payment totals and percentages by payment type.

    Any payment changes every percentage, so each micro-batch overwrites the whole table.
    """
    payments = Tables(spark, data_dir).stream(STAGE_PAYMENTS, pace.files_per_batch)
    store = TableStore(
        spark, resolve_output_root(spark, output_dir), LIVE_PAYMENT_MIX.name
    )

    def write_batch(totals: DataFrame) -> TableFolders:
        with Scratch(spark) as scratch:
            payment_mix = with_payment_percentage(scratch.materialize(totals))
            return {LIVE_PAYMENT_MIX: [store.write(LIVE_PAYMENT_MIX, payment_mix)]}

    write_stream_to_store(
        compute_payment_totals(payments), store, write_batch, pace, "complete"
    )
    return store.read(LIVE_PAYMENT_MIX)
