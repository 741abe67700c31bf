"""Purchase conversion rates for web sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, upper

from tallyhouse.functions.text import parse_flag
from tallyhouse.operators.frames import with_non_null_column
from tallyhouse.sources.tables import Tables

DIMENSIONS = ("visit_month", "visitor_type", "traffic_type", "region_code", "weekend")


def compute_conversion_rates(
    sessions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute conversion metrics for each uppercased value of each dimension in a single scan.

    Sessions with an unknown purchase outcome are excluded.
    """
    measures = ["purchased", "product_related"]
    labels = [upper(col(name).cast("string")).alias(name) for name in dimensions]
    return (
        with_non_null_column(sessions, "purchased", parse_flag("revenue"))
        .select(*measures, *labels)
        .unpivot(measures, list(dimensions), "dimension", "label")
        .groupBy("dimension", "label")
        .agg(
            count("*").alias("sessions"),
            F.sum("purchased").alias("purchases"),
            avg("purchased").alias("conversion"),
            avg("product_related").alias("mean_product_pages"),
        )
    )


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion rates by month, visitor type, traffic type, region and weekend flag."""
    return compute_conversion_rates(Tables(spark, data_dir).sessions)
