"""Jobs that query persisted warehouse tables by name with Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import STAR_TABLES
from tallyhouse.sources.scratch import resolve_output_root
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.catalog import run_sql
from tallyhouse.warehouse.star import Warehouse

_KEY_QUESTIONS_SQL = """
WITH months AS (
    SELECT month(OrderDate) AS number, count(*) AS total FROM dwh.Dim_Order GROUP BY 1
), payment_types AS (
    SELECT PaymentType, count(*) AS total FROM dwh.Fact_Payment GROUP BY 1
)
SELECT 'season' AS question,
    CASE WHEN number IN (12, 1, 2) THEN 'Winter' WHEN number <= 5 THEN 'Spring'
         WHEN number <= 8 THEN 'Summer' ELSE 'Fall' END AS label,
    CAST(NULL AS INT) AS month_number, sum(total) AS total,
    CAST(NULL AS DECIMAL(5, 2)) AS percentage
FROM months GROUP BY label
UNION ALL
SELECT 'month', rpad(date_format(make_date(2000, number, 15), 'MMMM'), 9), number, total, NULL
FROM months
UNION ALL
SELECT 'payment_type', PaymentType, NULL, total,
    CAST(100.0 * total / (SELECT sum(total) FROM payment_types) AS DECIMAL(5, 2))
FROM payment_types
UNION ALL
SELECT 'star', 'Fact_SalesLineItem', NULL, count(*), NULL
FROM dwh.Fact_SalesLineItem
    SEMI JOIN dwh.Dim_Time USING (TimeKey)
    SEMI JOIN dwh.Dim_Order USING (OrderID)
    SEMI JOIN dwh.Dim_User USING (UserID)
    SEMI JOIN dwh.Dim_Product USING (ProductID)
    SEMI JOIN dwh.Dim_Seller USING (SellerID)
"""
_ROW_COUNT_SQL = "SELECT 'table', '{0}', NULL, count(*), NULL FROM dwh.{0}"


def warehouse_sql(spark: SparkSession, store_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL against a rebuilt warehouse, using table names such as ``dwh.Dim_Order``."""
    return run_sql(Warehouse(spark, store_dir), sql)


def query_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and compute the key reports in SQL, referencing tables only by name.

    Counts orders per ``season`` and ``month``, payments per ``payment_type``, rows per ``table``,
    and sales rows with a match in all five dimensions (``star``).
    """
    warehouse = Warehouse(spark, resolve_output_root(spark, output_dir))
    warehouse.rebuild(Tables(spark, data_dir))
    row_count_queries = (_ROW_COUNT_SQL.format(spec.name) for spec in STAR_TABLES)
    return run_sql(
        warehouse, " UNION ALL ".join([_KEY_QUESTIONS_SQL, *row_count_queries])
    )
