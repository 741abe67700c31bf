"""Reports on delivery times, shipping routes and the effect of delays on buyer feedback."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    greatest,
    posexplode,
    trunc,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import total
from tallyhouse.functions.times import (
    MINUTES_PER_DAY,
    epoch_days,
    calendar_date,
    minutes_between,
)
from tallyhouse.operators.frames import grand_total
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.medians import with_exact_median
from tallyhouse.operators.series import fill_gaps
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import (
    get_dated_orders,
    get_delivered_orders,
    get_sales_lines,
    aggregate_scores_by_order,
    with_seller_state,
    with_user_state,
)

# Maps each fulfilment step to its start and end timestamp columns.
FULFILMENT_STEPS = {
    "approval": ("ordered_at", "approved_at"),
    "handling": ("approved_at", "picked_up_at"),
    "transit": ("picked_up_at", "delivered_at"),
}


def days_late() -> Column:
    """Return the calendar days from the promised date to delivery; negative if early."""
    return epoch_days("delivered_at") - epoch_days("promised_at")


def compute_punctuality_by_state(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute delivery count, mean duration, late delivery rate and mean delay per buyer state."""
    is_late = days_late() > 0
    return (
        with_user_state(get_delivered_orders(orders), users)
        .groupBy("user_state")
        .agg(
            count("*").alias("deliveries"),
            (F.sum("delivery_minutes") / count("*") / MINUTES_PER_DAY).alias(
                "mean_days"
            ),
            count("promised_at").alias("estimated"),
            count_if(is_late).alias("late"),
            try_divide(count_if(is_late), count("promised_at")).alias("late_share"),
            avg(when(is_late, days_late())).alias("mean_days_late"),
        )
    )


def compute_step_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean and median duration per order month and fulfilment step.

    Also counts orders with valid, negative and missing durations. Only valid durations contribute
    to the mean and median.
    """
    group_cols = ["order_month", "step"]
    minutes = col("minutes")
    row_count = col("rows")
    histogram = materialize(
        get_dated_orders(orders)
        .select(
            trunc(calendar_date("ordered_at"), "month").alias("order_month"),
            *(
                minutes_between(*timestamp_cols).alias(step)
                for step, timestamp_cols in FULFILMENT_STEPS.items()
            ),
        )
        .unpivot("order_month", list(FULFILMENT_STEPS), "step", "minutes")
        .groupBy(*group_cols, minutes)
        .agg(count("*").alias("rows"))
    )
    is_valid = minutes >= 0
    valid_count = total(when(is_valid, row_count))
    summary = histogram.groupBy(*group_cols).agg(
        valid_count.alias("measured"),
        total(when(~is_valid, row_count)).alias("backwards"),
        total(when(minutes.isNull(), row_count)).alias("unmeasured"),
        try_divide(F.sum(when(is_valid, minutes * row_count)), valid_count).alias(
            "mean_minutes"
        ),
    )
    return with_exact_median(
        summary, histogram.filter(is_valid), group_cols, "minutes", "median_minutes"
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count the orders placed and delivered each day, and those open and overdue at end of day.

    Each order increments a count on one day and decrements it on another, so running sums avoid
    a range join between orders and the days they span.
    """
    placed_day = epoch_days("ordered_at")
    delivered_day = epoch_days("delivered_at")
    due_day = greatest(placed_day, epoch_days("promised_at"))
    is_late = col("promised_at").isNotNull() & (due_day < delivered_day)
    events = {
        "placed": placed_day,
        "delivered": delivered_day,
        "fell_due": when(is_late, due_day),
        "caught_up": when(is_late, delivered_day),
    }
    daily_counts = (
        get_delivered_orders(orders)
        .select(posexplode(array(*events.values())).alias("event", "day"))
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            *(
                count_if(col("event") == index).alias(name)
                for index, name in enumerate(events)
            )
        )
    )

    def compute_running_balance(inflow_col: str, outflow_col: str) -> Column:
        return F.sum(col(inflow_col) - col(outflow_col)).over(Window.orderBy("day"))

    return fill_gaps(daily_counts, "day").select(
        date_from_unix_date("day").alias("calendar_day"),
        "placed",
        "delivered",
        compute_running_balance("placed", "delivered").alias("open_orders"),
        compute_running_balance("fell_due", "caught_up").alias("overdue_orders"),
    )


def compute_shipping_route_totals(
    lines: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate lines, orders, shipping cost and weight by ``seller_state`` and ``user_state``."""
    weights = products.select("product_id", "product_weight_g")
    routes = materialize(
        with_seller_state(join_lookup(lines, weights, "product_id"), sellers)
        .groupBy("seller_state", "user_state")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            total("shipping_cost").alias("shipping"),
            total("product_weight_g").alias("weight_g"),
        )
    )
    return routes.withColumn(
        "line_share", col("line_count") / grand_total(routes, "line_count")
    )


def compute_scores_by_delay(feedback: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the feedback form count, mean score and share of low scores by days late."""
    form_count = F.sum("forms")
    return (
        aggregate_scores_by_order(feedback)
        .join(
            get_dated_orders(orders).select("order_id", days_late().alias("days_late")),
            "order_id",
        )
        .groupBy("days_late")
        .agg(
            form_count.alias("forms"),
            (F.sum("score_sum") / form_count).alias("mean_score"),
            (F.sum("low_scores") / form_count).alias("low_share"),
        )
    )


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery times and late deliveries per buyer state."""
    tables = Tables(spark, data_dir)
    return compute_punctuality_by_state(tables.orders, tables.users)


def fulfilment_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval, handling and transit durations by month."""
    return compute_step_durations(Tables(spark, data_dir).orders)


def open_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily backlog of open and overdue orders."""
    return compute_daily_backlog(Tables(spark, data_dir).orders)


def shipping_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping volume for each route from seller state to buyer state."""
    tables = Tables(spark, data_dir)
    lines = get_sales_lines(tables.items, tables.orders, tables.users)
    return compute_shipping_route_totals(lines, tables.products, tables.sellers)


def feedback_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how early or late delivery affects feedback scores."""
    tables = Tables(spark, data_dir)
    return compute_scores_by_delay(tables.feedback, tables.orders)
