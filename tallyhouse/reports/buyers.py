"""Buyer retention, purchase frequency and RFM (recency, frequency, monetary) segmentation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    concat_ws,
    count,
    lit,
    unix_date,
    when,
)

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_non_empty
from tallyhouse.functions.times import MINUTES_PER_DAY, calendar_date, epoch_minutes
from tallyhouse.operators.medians import with_exact_median
from tallyhouse.operators.ordering import with_window_columns
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import get_dated_orders, with_user_state

# Maps each RFM score column to its source measure. Higher is better for all three.
_RFM_SCORE_COLUMNS = {
    "recency_score": "last_day",
    "frequency_score": "order_count",
    "revenue_score": "revenue",
}


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention, with cohorts defined by first order month."""
    active_months = (
        get_dated_orders(orders.filter(is_non_empty("user_name")))
        .select("user_name", month_index(calendar_date("ordered_at")).alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort = F.min("month").over(Window.partitionBy("user_name"))
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort", cohort)
        .groupBy(
            month_start(col("cohort")).alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
        )
        .agg(count("*").alias("active_buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def compute_purchase_frequency(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute buyer, repeat buyer and order counts and median days between orders, per state.

    Only buyers present in ``users`` are included.
    """
    order_minute = col("minute")
    gap_minutes = col("gap")
    row_count = col("rows")
    buyer_orders = with_user_state(get_dated_orders(orders), users, "inner").select(
        "user_state",
        "user_name",
        "order_id",
        epoch_minutes("ordered_at").alias("minute"),
    )
    sequenced_orders = with_window_columns(
        materialize(buyer_orders),
        order=["minute", "order_id"],
        group=["user_name"],
        previous={"minute_before": order_minute},
        following={"minute_after": order_minute},
    )
    # A null gap identifies a buyer's first order.
    histogram = materialize(
        sequenced_orders.groupBy(
            "user_state", (order_minute - col("minute_before")).alias("gap")
        ).agg(count("*").alias("rows"), count("minute_after").alias("followed"))
    )
    summary = histogram.groupBy("user_state").agg(
        total(when(gap_minutes.isNull(), row_count)).alias("buyers"),
        total(when(gap_minutes.isNull(), col("followed"))).alias("repeat_buyers"),
        F.sum(row_count).alias("order_count"),
    )
    summary = with_exact_median(
        summary, histogram, ["user_state"], "gap", "median_gap_days"
    )
    return summary.withColumn(
        "median_gap_days", col("median_gap_days") / MINUTES_PER_DAY
    )


def compute_rfm_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Score each buyer's recency, order count and revenue from 1 to 5.

    Scores are quintiles, based on the share of buyers who rank strictly lower on the measure.
    """
    order_values = items.groupBy("order_id").agg(F.sum("price").alias("value"))
    buyers = materialize(
        get_dated_orders(orders.filter(is_non_empty("user_name")))
        .join(order_values, "order_id", "left")
        .groupBy("user_name")
        .agg(
            F.max(unix_date(calendar_date("ordered_at")))
            .cast("bigint")
            .alias("last_day"),
            count("*").alias("order_count"),
            total("value").alias("revenue"),
        )
    )
    buyer_count, latest_day = buyers.agg(count("*"), F.max("last_day")).first()

    # Rank the distinct values of each measure, so tied buyers add no ranking work.
    measure_values = buyers.unpivot(
        [], list(_RFM_SCORE_COLUMNS.values()), "measure", "value"
    )
    histogram = materialize(measure_values.groupBy("measure", "value").count())
    cumulative_counts = with_window_columns(
        histogram, ["value"], ["measure"], running={"so_far": col("count")}
    )
    quintile = call_function(
        "div", 5 * (col("so_far") - col("count")), lit(buyer_count)
    )
    # Collect the minimum value for each measure and score (at most 15 rows).
    thresholds = (
        cumulative_counts.groupBy("measure", (quintile + 1).alias("score"))
        .agg(F.min("value"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        value = col(measure)
        eligible_scores = (
            when(value >= min_value, score)
            for name, score, min_value in thresholds
            if name == measure
        )
        return array_max(array(lit(1), *eligible_scores))

    scored_buyers = buyers.select(
        "user_name",
        (lit(latest_day) - col("last_day")).cast("int").alias("recency_days"),
        "order_count",
        "revenue",
        *(
            compute_score(measure).alias(name)
            for name, measure in _RFM_SCORE_COLUMNS.items()
        ),
    )
    return scored_buyers.withColumn("segment", concat_ws("", *_RFM_SCORE_COLUMNS))


def buyer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value."""
    tables = Tables(spark, data_dir)
    return compute_rfm_scores(tables.orders, tables.items)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer retention by cohort and months since first order."""
    return compute_cohort_retention(Tables(spark, data_dir).orders)


def purchase_frequency_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase frequency per buyer state."""
    tables = Tables(spark, data_dir)
    return compute_purchase_frequency(tables.orders, tables.users)
