"""Order volume by hour, calendar period and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, dayofweek, hour, when

from tallyhouse.functions.dates import MONTHS, SEASONS, WEEKDAYS, season_number
from tallyhouse.functions.numbers import percentage
from tallyhouse.functions.times import epoch_days
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.operators.series import fill_gaps
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import get_dated_orders

# Inclusive hour bounds of the 10:00-22:00 peak period used for staffing plans.
PEAK_HOURS = (10, 21)


def compute_hourly_shares(orders: DataFrame) -> DataFrame:
    """Return the order count and percentage of all orders for each hour of the day."""
    order_count = col("order_count")
    all_hours_window = Window.partitionBy()
    return (
        get_dated_orders(orders)
        .groupBy(hour("ordered_at").alias("order_hour"))
        .agg(count("*").alias("order_count"))
        .withColumn(
            "percentage",
            percentage(order_count, F.sum(order_count).over(all_hours_window)),
        )
        .withColumn("busy_hours", col("order_hour").between(*PEAK_HOURS))
    )


def count_orders_by_calendar_period(orders: DataFrame) -> DataFrame:
    """Count orders for every season, month and weekday, with a sort key for the labels."""
    month = F.month("ordered_at")
    axes = {
        "season": (SEASONS, season_number(month)),
        "month": (MONTHS, month),
        "weekday": (WEEKDAYS, dayofweek("ordered_at")),
    }
    counts = (
        get_dated_orders(orders)
        .select(*(sort_order.alias(axis) for axis, (_, sort_order) in axes.items()))
        .unpivot([], list(axes), "axis", "sort_order")
        .groupBy("axis", "sort_order")
        .agg(count("*").alias("order_count"))
    )
    labels = create_literal_df(
        orders.sparkSession,
        [
            (axis, label, sort_order)
            for axis, (names, _) in axes.items()
            for sort_order, label in enumerate(names, start=1)
        ],
        "axis string, label string, sort_order int",
    )
    return (
        labels.join(counts, ["axis", "sort_order"], "left")
        .select("axis", "label", "sort_order", "order_count")
        .fillna(0, "order_count")
        .orderBy("axis", "sort_order")
    )


def detect_order_spikes(
    orders: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Return daily order counts, flagging days above ``factor`` times the trailing mean."""
    order_count = col("order_count")
    daily_counts = (
        get_dated_orders(orders)
        .groupBy(epoch_days("ordered_at").alias("day"))
        .agg(count("*").alias("order_count"))
    )
    baseline_window = Window.orderBy("day").rowsBetween(-baseline_days, -1)
    baseline_total = when(
        count("*").over(baseline_window) == baseline_days,
        F.sum(order_count).over(baseline_window),
    )
    is_spike = (baseline_total > 0) & (
        order_count * baseline_days > baseline_total * factor
    )
    return fill_gaps(daily_counts, "day").select(
        date_from_unix_date("day").alias("order_day"),
        order_count,
        (baseline_total / baseline_days).alias("baseline"),
        is_spike.eqNullSafe(True).alias("spike"),
    )


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order volume by hour of the day for staffing plans."""
    return compute_hourly_shares(Tables(spark, data_dir).orders)


def orders_in_calendar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by season, month and weekday, in calendar rather than alphabetical order."""
    return count_orders_by_calendar_period(Tables(spark, data_dir).orders)


def daily_order_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with more than twice the mean order count of the preceding four weeks."""
    return detect_order_spikes(Tables(spark, data_dir).orders)
