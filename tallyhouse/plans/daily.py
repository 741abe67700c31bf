"""End-to-end pipeline, from pending input files to the key business reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rtrim

from tallyhouse.ingest.feeds import KEYED_FEEDS
from tallyhouse.operators.frames import create_literal_df, union_all
from tallyhouse.plans.loads import run_loaders
from tallyhouse.reports.key_questions import (
    count_orders_by_month,
    count_orders_by_season,
    compute_payment_shares,
)
from tallyhouse.schema import DIM_ORDER, FACT_PAYMENT, FACT_SALES
from tallyhouse.sources.inbox import CSV, Inbox
from tallyhouse.sources.scratch import resolve_output_root
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.star import Warehouse


def feeds_to_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the star schema's CSV feeds, rebuild the warehouse and compute the key reports.

    Returns a ``total`` for each ``section`` and ``label``: rows per ``table``, orphaned sales rows
    (``orphans``), orders per ``season`` and ``month``, and payments per ``payment_type``.
    Rerunning after an interruption resumes the pipeline without loading anything twice.
    """
    source_tables = Tables(spark, data_dir)
    root = resolve_output_root(spark, output_dir)
    inbox = Inbox.from_tables(source_tables, [CSV])
    run_loaders(source_tables, root, KEYED_FEEDS, lambda _: inbox)

    warehouse = Warehouse(spark, root)
    checks = {
        check.table_name: check for check in warehouse.rebuild(Tables(spark, root))
    }
    totals = [("table", name, check.row_count) for name, check in checks.items()]
    totals.append(("orphans", FACT_SALES.name, checks[FACT_SALES.name].orphan_rows))

    orders_df = warehouse.read(DIM_ORDER)
    payments_df = warehouse.read(FACT_PAYMENT)
    return union_all(
        [
            create_literal_df(
                spark, totals, "section string, label string, total bigint"
            ),
            _build_report_section(
                "season",
                count_orders_by_season(orders_df),
                col("Season"),
                "TotalOrders",
            ),
            _build_report_section(
                "month",
                count_orders_by_month(orders_df),
                rtrim("MonthName"),
                "TotalOrders",
            ),
            _build_report_section(
                "payment_type",
                compute_payment_shares(payments_df),
                col("PaymentType"),
                "NumberOfPayments",
            ),
        ]
    )


def _build_report_section(
    name: str, report_df: DataFrame, label: Column, total_column: str
) -> DataFrame:
    return report_df.select(lit(name), label, total_column).toDF(
        "section", "label", "total"
    )
