"""Dimension table builders. Each dimension is derived from a single staging table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    dayofmonth,
    explode,
    month,
    quarter,
    upper,
    year,
)

from tallyhouse import schema
from tallyhouse.functions.dates import day_of_week, date_key
from tallyhouse.functions.text import fill_missing_label
from tallyhouse.functions.times import parse_us_timestamp
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.warehouse.views import get_dated_orders

# Only actual events populate the time dimension, so the estimated delivery date is excluded.
CALENDAR_SOURCE_COLUMNS = (
    "order_date",
    "order_approved_date",
    "pickup_date",
    "delivered_date",
)


def build_dim_user(users: DataFrame) -> DataFrame:
    """Build the deduplicated user dimension, uppercasing city and state for consistent grouping."""
    column_mapping = {
        "UserID": "user_name",
        "UserCity": upper("customer_city"),
        "UserState": upper("customer_state"),
        "UserZIPCode": "customer_zip_code",
    }
    return conform_to_schema(users, schema.DIM_USER, column_mapping).distinct()


def build_dim_seller(sellers: DataFrame) -> DataFrame:
    """Build the deduplicated seller dimension, uppercasing city and state for consistent grouping."""
    column_mapping = {
        "SellerID": "seller_id",
        "SellerCity": upper("seller_city"),
        "SellerState": upper("seller_state"),
        "SellerZIPCode": "seller_zip_code",
    }
    return conform_to_schema(sellers, schema.DIM_SELLER, column_mapping).distinct()


def build_dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension, filling missing categories with ``N/A``."""
    column_mapping = {
        "ProductID": "product_id",
        "ProductCategory": fill_missing_label("product_category"),
        "ProductNameLength": "product_name_length",
        "ProductDescriptionLength": "product_description_length",
        "ProductPhotosQty": "product_photos_qty",
        "ProductWeight_g": "product_weight_g",
        "ProductLength_cm": "product_length_cm",
        "ProductHeight_cm": "product_height_cm",
        "ProductWidth_cm": "product_width_cm",
    }
    return conform_to_schema(products, schema.DIM_PRODUCT, column_mapping)


def build_dim_order(orders: DataFrame) -> DataFrame:
    """Build the order dimension with parsed timestamps, dropping rows with no valid order date."""
    column_mapping = {
        "OrderID": "order_id",
        "UserID": "user_name",
        "OrderStatus": "order_status",
        "OrderDate": "ordered_at",
        "OrderApprovedDate": "approved_at",
        "PickupDate": "picked_up_at",
        "DeliveredDate": "delivered_at",
        "EstimatedTimeDelivery": "promised_at",
    }
    return conform_to_schema(get_dated_orders(orders), schema.DIM_ORDER, column_mapping)


def dim_time(orders: DataFrame) -> DataFrame:
    """Build the time dimension from order, approval, pickup and delivery dates.

    Gaps between dates are not filled.
    """
    day = col("day")
    event_dates = array(
        *(parse_us_timestamp(name).cast("date") for name in CALENDAR_SOURCE_COLUMNS)
    )
    days = (
        orders.select(explode(event_dates).alias("day"))
        .filter(day.isNotNull())
        .distinct()
    )
    column_mapping = {
        "TimeKey": date_key(day),
        "FullDate": day,
        "Year": year(day),
        "Quarter": quarter(day),
        "Month": month(day),
        "Day": dayofmonth(day),
        "DayOfWeek": day_of_week(day),
    }
    return conform_to_schema(days, schema.DIM_TIME, column_mapping)


def build_dim_sessions(sessions: DataFrame) -> DataFrame:
    """Build the web sessions dimension from staging without transforming any values."""
    return sessions.select(*schema.DIM_SESSIONS.columns)
