"""The warehouse's three core business reports: peak season, peak month and payment mix.

The DataFrame transforms take ``Dim_Order`` and ``Fact_Payment``, stored or derived on the fly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, month, rpad

from tallyhouse.functions.dates import MONTHS, month_name, season
from tallyhouse.functions.numbers import percentage
from tallyhouse.functions.text import underscores_to_spaces
from tallyhouse.operators.frames import grand_total
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.dimensions import build_dim_order


def count_orders_by_season(orders: DataFrame) -> DataFrame:
    """Count orders per season across all years, sorted by descending count."""
    return (
        orders.groupBy(season(month("OrderDate")).alias("Season"))
        .agg(count("*").alias("TotalOrders"))
        .orderBy(desc("TotalOrders"), "Season")
    )


def count_orders_by_month(orders: DataFrame) -> DataFrame:
    """Count orders per month of year, sorted by descending count.

    Month names are right-padded to the length of the longest name.
    """
    padded_name = rpad(month_name(col("MonthNumber")), max(map(len, MONTHS)), " ")
    return (
        orders.groupBy(month("OrderDate").alias("MonthNumber"))
        .agg(count("*").alias("TotalOrders"))
        .select("MonthNumber", padded_name.alias("MonthName"), "TotalOrders")
        .orderBy(desc("TotalOrders"), "MonthNumber")
    )


def with_payment_percentage(counts: DataFrame) -> DataFrame:
    """Add ``PercentageOfTotal``, each payment type's share of the total ``NumberOfPayments``."""
    share = percentage(col("NumberOfPayments"), grand_total(counts, "NumberOfPayments"))
    return counts.withColumn("PercentageOfTotal", share)


def compute_payment_shares(payments: DataFrame) -> DataFrame:
    """Compute the count and share of payments (not orders) per type, sorted by descending count."""
    counts = payments.groupBy("PaymentType").agg(count("*").alias("NumberOfPayments"))
    return with_payment_percentage(counts).orderBy(
        desc("NumberOfPayments"), "PaymentType"
    )


def peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seasons by order count."""
    return count_orders_by_season(build_dim_order(Tables(spark, data_dir).orders))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months of the year by order count."""
    return count_orders_by_month(build_dim_order(Tables(spark, data_dir).orders))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by their share of all payments."""
    payments = Tables(spark, data_dir).payments
    return compute_payment_shares(
        payments.select(underscores_to_spaces("payment_type").alias("PaymentType"))
    )
