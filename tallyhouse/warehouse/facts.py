"""Fact table builders. They read only staging, so they can run in parallel with the dimensions."""

from pyspark.sql import Column, DataFrame

from tallyhouse import schema
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.text import underscores_to_spaces
from tallyhouse.functions.times import calendar_date, parse_us_timestamp
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.warehouse.views import get_answered_feedback, get_dated_orders


def build_fact_payment(payments: DataFrame) -> DataFrame:
    """Build the payment fact with gapless IDs from 1, ordered by order ID and payment sequence."""
    column_mapping = {
        "PaymentID": "payment_id",
        "OrderID": "order_id",
        "PaymentSequential": "payment_sequential",
        "PaymentType": underscores_to_spaces("payment_type"),
        "PaymentInstallments": "payment_installments",
        "PaymentValue": "payment_value",
    }
    numbered_payments = with_row_number(
        payments, "payment_id", schema.STAGE_PAYMENTS.key
    )
    return conform_to_schema(numbered_payments, schema.FACT_PAYMENT, column_mapping)


def build_fact_feedback(feedback: DataFrame) -> DataFrame:
    """Build the feedback fact from answered feedback forms."""
    column_mapping = {
        "FeedbackID": "feedback_id",
        "OrderID": "order_id",
        "FeedbackScore": "feedback_score",
        "FeedbackFormSentDate": "sent_at",
        "FeedbackAnswerDate": "answered_at",
    }
    return conform_to_schema(
        get_answered_feedback(feedback), schema.FACT_FEEDBACK, column_mapping
    )


def build_fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the sales fact with one row per line item of each order with a valid order date.

    Rows that reference unknown products, sellers or buyers are retained.
    """
    return to_sales_rows(
        join_lookup(items, get_order_headers(orders), "order_id", "inner")
    )


def get_order_headers(orders: DataFrame) -> DataFrame:
    """Return the order-level sales columns: ``order_id``, ``user_name`` and ``time_key``."""
    order_date_key = date_key(calendar_date("ordered_at"))
    return get_dated_orders(orders).select(
        "order_id", "user_name", order_date_key.alias("time_key")
    )


def order_time_key() -> Column:
    """Return the date key of a staged order, or null if its order date cannot be parsed."""
    return date_key(parse_us_timestamp("order_date").cast("date"))


def to_sales_rows(
    line_items: DataFrame,
    spec: schema.TableSpec = schema.FACT_SALES,
    **extra_columns: Column
) -> DataFrame:
    """Conform line items already joined with :func:`get_order_headers` to a sales fact schema."""
    column_mapping = {
        "OrderID": "order_id",
        "ProductID": "product_id",
        "LineItemNumber": "order_item_id",
        "UserID": "user_name",
        "SellerID": "seller_id",
        "TimeKey": "time_key",
        "Price": "price",
        "ShippingCost": "shipping_cost",
    }
    return conform_to_schema(line_items, spec, column_mapping | extra_columns)
