"""Revenue over time, by product and by seller."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    nullif,
    try_divide,
    year,
)

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import is_non_empty
from tallyhouse.functions.times import calendar_date, parse_iso_timestamp
from tallyhouse.operators.frames import grand_total
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_row_number, with_window_columns
from tallyhouse.operators.series import fill_gaps
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import (
    get_dated_orders,
    get_sales_lines,
    aggregate_scores_by_order,
    with_category,
)


def compute_revenue_trend(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly orders and revenue, with year-to-date revenue and 1- and 12-month growth."""
    order_revenue = items.groupBy("order_id").agg(total("price").alias("revenue"))
    monthly_totals = (
        get_dated_orders(orders)
        .join(order_revenue, "order_id")
        .groupBy(month_index(calendar_date("ordered_at")).alias("month"))
        .agg(count("*").alias("order_count"), F.sum("revenue").alias("revenue"))
    )
    revenue = col("revenue")
    month_start_date = month_start(col("month"))

    def compute_growth(lag_months: int) -> Column:
        return (
            try_divide(revenue, lag(revenue, lag_months).over(Window.orderBy("month")))
            - 1
        )

    ytd_window = Window.partitionBy(year(month_start_date)).orderBy("month")
    return fill_gaps(monthly_totals, "month").select(
        month_start_date.alias("order_month"),
        "order_count",
        revenue,
        F.sum(revenue).over(ytd_window).alias("revenue_ytd"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def rank_products_by_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank sold products by revenue, overall and within category, with cumulative revenue share."""
    product_revenue = (
        lines.filter(is_non_empty("product_id"))
        .groupBy("product_id")
        .agg(total("price").alias("revenue"))
    )
    product_revenue = materialize(with_category(product_revenue, products)).withColumn(
        "descending", -col("revenue")
    )
    sort_columns = ["descending", "product_id"]
    overall_ranks = with_window_columns(
        product_revenue,
        sort_columns,
        running={"overall_place": lit(1), "revenue_so_far": col("revenue")},
    )
    category_ranks = with_row_number(
        product_revenue, "category_place", sort_columns, ["category"]
    )
    cumulative_share = try_divide(
        "revenue_so_far", grand_total(product_revenue, "revenue")
    )
    return overall_ranks.join(
        category_ranks.select("product_id", "category_place"), "product_id"
    ).select(
        *("product_id", "category", "revenue", "overall_place", "category_place"),
        cumulative_share.alias("cumulative_share"),
    )


def compute_seller_metrics(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Compute each seller's lines, orders, buyers, revenue, late pickups and mean feedback score.

    Line items are first aggregated to one row per seller and order, so each feedback form counts
    once per seller regardless of how many line items the seller has in the order.
    """
    scored_orders = get_dated_orders(orders).join(
        aggregate_scores_by_order(feedback), "order_id", "left"
    )
    is_late = col("picked_up_at") > parse_iso_timestamp("pickup_limit_date")
    seller_order_metrics = (
        join_lookup(items, scored_orders, "order_id", "inner")
        .groupBy("seller_id", "order_id", "user_name", "forms", "score_sum")
        .agg(
            count("*").alias("line_count"),
            F.sum("price").alias("revenue"),
            count_if(is_late).alias("late_pickups"),
        )
    )
    seller_metrics = seller_order_metrics.groupBy("seller_id").agg(
        F.sum("line_count").alias("line_count"),
        count("*").alias("order_count"),
        count_distinct(nullif("user_name", lit(""))).alias("buyers"),
        F.sum("revenue").alias("revenue"),
        F.sum("late_pickups").alias("late_pickups"),
        (F.sum("score_sum") / F.sum("forms")).alias("mean_score"),
    )
    zero_fill_columns = [
        "line_count",
        "order_count",
        "buyers",
        "revenue",
        "late_pickups",
    ]
    return (
        sellers.select("seller_id")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, zero_fill_columns)
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue with year-to-date totals and growth."""
    tables = Tables(spark, data_dir)
    return compute_revenue_trend(tables.items, tables.orders)


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and report revenue concentration."""
    tables = Tables(spark, data_dir)
    return rank_products_by_revenue(
        get_sales_lines(tables.items, tables.orders), tables.products
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, buyers, missed pickup deadlines and feedback for every seller."""
    tables = Tables(spark, data_dir)
    return compute_seller_metrics(
        tables.sellers, tables.items, tables.orders, tables.feedback
    )
