"""Payment installment statistics and reconciliation of payments against billed amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import underscores_to_spaces
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.medians import with_exact_median
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables


def compute_installment_statistics(payments: DataFrame) -> DataFrame:
    """Compute payment count, share, total, mean and median by type and number of installments."""
    group_columns = ["payment_type", "installments"]
    value = col("payment_value")
    row_count = col("rows")
    histogram = materialize(
        payments.groupBy(
            underscores_to_spaces("payment_type").alias("payment_type"),
            col("payment_installments").alias("installments"),
            value,
        ).agg(count("*").alias("rows"))
    )
    summary = histogram.groupBy(*group_columns).agg(
        F.sum(row_count).alias("payment_count"),
        F.sum(value * row_count).alias("total_value"),
        F.sum(when(value.isNotNull(), row_count)).alias("valued"),
    )
    # Wrap the join key in a struct so that null payment types also match.
    type_key = struct("payment_type").alias("type")
    type_counts = histogram.groupBy(type_key).agg(F.sum(row_count).alias("type_count"))
    summary = with_exact_median(
        summary, histogram, group_columns, "payment_value", "median_value"
    )
    return join_lookup(summary.select("*", type_key), type_counts, "type").select(
        *group_columns,
        "payment_count",
        (col("payment_count") / col("type_count")).alias("type_share"),
        "total_value",
        (col("total_value") / col("valued")).alias("mean_value"),
        "median_value",
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no items, no payments, or totals that differ beyond a rounding tolerance.

    Amounts are truncated to whole units on load, so each price, shipping cost and payment may be
    understated by up to one unit.
    """
    line_count = col("line_count")
    payment_count = col("payment_count")
    difference = col("paid") - col("billed")
    tolerance = 2 * line_count + payment_count
    mismatch_reason = (
        when(line_count == 0, "no_items")
        .when(payment_count == 0, "no_payment")
        .when(difference > tolerance, "overpaid")
        .when(difference < -tolerance, "underpaid")
    )
    return (
        union_all([items, payments])
        .groupBy("order_id")
        .agg(
            count("order_item_id").alias("line_count"),
            count("payment_sequential").alias("payment_count"),
            (total("price") + total("shipping_cost")).alias("billed"),
            total("payment_value").alias("paid"),
        )
        .filter(mismatch_reason.isNotNull())
        .select(
            *(
                "order_id",
                mismatch_reason.alias("problem"),
                line_count,
                payment_count,
                "billed",
                "paid",
            ),
            difference.alias("difference"),
        )
    )


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment counts and amounts by payment type and number of installments."""
    return compute_installment_statistics(Tables(spark, data_dir).payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match their item totals."""
    tables = Tables(spark, data_dir)
    return find_payment_mismatches(tables.items, tables.payments)
