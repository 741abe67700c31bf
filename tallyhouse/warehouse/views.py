"""Shared views used by the star schema and all reports.

Each view exposes more columns than most callers use; Spark prunes the rest from scans and joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, upper

from tallyhouse.functions.text import fill_missing_label, underscores_to_spaces
from tallyhouse.functions.times import (
    parse_iso_timestamp,
    minutes_between,
    parse_us_timestamp,
)
from tallyhouse.operators.frames import with_non_null_column
from tallyhouse.operators.joins import join_lookup


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a valid order date, regardless of status.

    The other timestamps are null if the step was not reached or the value cannot be parsed.
    """
    return with_non_null_column(
        orders, "ordered_at", parse_us_timestamp("order_date")
    ).select(
        "order_id",
        "user_name",
        "order_status",
        "ordered_at",
        parse_us_timestamp("order_approved_date").alias("approved_at"),
        parse_us_timestamp("pickup_date").alias("picked_up_at"),
        parse_us_timestamp("delivered_date").alias("delivered_at"),
        parse_us_timestamp("estimated_time_delivery").alias("promised_at"),
    )


def get_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return orders with ``delivery_minutes``, excluding null or negative durations."""
    delivery_minutes = minutes_between("ordered_at", "delivered_at")
    delivered_orders = with_non_null_column(
        get_dated_orders(orders), "delivery_minutes", delivery_minutes
    )
    return delivered_orders.filter(col("delivery_minutes") >= 0)


def get_sales_lines(
    items: DataFrame, orders: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Join line items to orders that have a valid order date.

    If ``users`` is given, also add ``user_state``, which is joined per order rather than per item.
    """
    dated_orders = get_dated_orders(orders)
    if users is not None:
        dated_orders = with_user_state(dated_orders, users)
    return join_lookup(items, dated_orders, "order_id", "inner")


def get_answered_feedback(feedback: DataFrame) -> DataFrame:
    """Return feedback forms with valid ``sent_at`` and ``answered_at`` timestamps."""
    answered_feedback = with_non_null_column(
        feedback, "answered_at", parse_iso_timestamp("feedback_answer_date")
    )
    return with_non_null_column(
        answered_feedback, "sent_at", parse_iso_timestamp("feedback_form_sent_date")
    )


def aggregate_scores_by_order(feedback: DataFrame) -> DataFrame:
    """Return the form count, score sum and number of low scores (1 or 2) for each order.

    Only answered forms with a score from 1 to 5 are included.
    """
    score = col("feedback_score")
    return (
        get_answered_feedback(feedback.filter(score.between(1, 5)))
        .groupBy("order_id")
        .agg(
            count("*").alias("forms"),
            F.sum(score).alias("score_sum"),
            count_if(score <= 2).alias("low_scores"),
        )
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add a human-readable ``category``, using ``N/A`` for unknown or uncategorized products."""
    categories = products.select(
        "product_id", underscores_to_spaces("product_category").alias("category")
    )
    return join_lookup(df, categories, "product_id").withColumn(
        "category", fill_missing_label("category")
    )


def with_user_state(df: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Add the upper-cased ``user_state`` of each row's buyer."""
    states = users.select("user_name", upper("customer_state").alias("user_state"))
    return join_lookup(df, states, "user_name", how)


def with_seller_state(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the upper-cased ``seller_state`` of each row's seller."""
    states = sellers.select("seller_id", upper("seller_state").alias("seller_state"))
    return join_lookup(df, states, "seller_id")
