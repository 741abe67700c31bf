"""Jobs that derive order changes from the archive, since staging keeps only the first version."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.store import publish
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.order_versions import (
    CURRENT_ORDERS,
    ORDER_HISTORY,
    diff_archive_against_staging,
    build_current_orders,
    build_order_history,
)


def archive_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archived orders as duplicates or changes, and list the changed columns."""
    tables = Tables(spark, data_dir)
    return diff_archive_against_staging(tables.orders, tables.order_archive)


def merge_latest_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``current_orders``: staged orders with their latest archived change applied."""
    tables = Tables(spark, data_dir)
    return publish(
        CURRENT_ORDERS,
        build_current_orders(tables.orders, tables.order_archive),
        output_dir,
    )


def order_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``order_history`` and return the status and validity period of each version."""
    tables = Tables(spark, data_dir)
    history_df = publish(
        ORDER_HISTORY,
        build_order_history(tables.orders, tables.order_archive),
        output_dir,
    )
    return history_df.select(
        "order_id", "version_no", "order_status", "valid_from", "valid_to", "copies"
    )
