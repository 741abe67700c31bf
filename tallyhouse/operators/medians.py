"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, shiftright, struct

# Each bucket spans 2 ** BUCKET_BITS consecutive values, so 32-bit values need 2 ** 16 buckets.
BUCKET_BITS = 16


def with_exact_median(
    summary: DataFrame,
    histogram: DataFrame,
    group: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's exact median to ``summary``, or null if the group has no values.

    ``histogram`` has the group columns, an integer ``value_col`` and its frequency in ``rows``.
    Spark's ``median`` holds a group's distinct values in one task's memory. This instead uses
    per-bucket counts to locate the bucket containing the median, then scans only that bucket.
    """
    bucketed = histogram.filter(col(value_col).isNotNull()).select(
        struct(*group).alias("_group"),
        shiftright(value_col, BUCKET_BITS).alias("band"),
        col(value_col).alias("value"),
        "rows",
    )
    # For n rows, the 0-based median positions are (n - 1) // 2 and n // 2.
    group_size = col("size")
    running_count = col("reached")
    row_count = col("rows")
    lower_middle = shiftright(group_size - 1, 1)
    upper_middle = shiftright(group_size, 1)
    contains_median = (running_count > lower_middle) & (
        running_count - row_count <= upper_middle
    )

    group_window = Window.partitionBy("_group")
    median_buckets = (
        bucketed.groupBy("_group", "band")
        .agg(F.sum(row_count).alias("rows"))
        .withColumns(
            {
                "size": F.sum(row_count).over(group_window),
                "reached": F.sum(row_count).over(group_window.orderBy("band")),
            }
        )
        .filter(contains_median)
        .select(
            "_group", "band", "size", (running_count - row_count).alias("before_band")
        )
    )
    bucket_window = Window.partitionBy("_group", "band").orderBy("value")
    medians = (
        bucketed.join(median_buckets, ["_group", "band"])
        .withColumn(
            "reached", col("before_band") + F.sum(row_count).over(bucket_window)
        )
        .filter(contains_median)
        .groupBy("_group")
        .agg(avg("value").alias(output_col))
    )
    keyed_summary = summary.withColumn("_group", struct(*group))
    return keyed_summary.join(medians, "_group", "left").drop("_group")
