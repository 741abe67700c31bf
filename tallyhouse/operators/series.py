"""Gap filling for time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(totals: DataFrame, period_col: str) -> DataFrame:
    """Add a row of zeros for each missing period between the first and the last.

    ``period_col`` holds an integer such as a day number. The result size is bounded by the date
    range regardless of source data volume, so unpartitioned windows over it are safe.
    """
    period = col(period_col)
    fill_end = coalesce(lead(period).over(Window.orderBy(period)) - 1, period)
    filled = totals.withColumn("_last", fill_end).withColumn(
        "_period", explode(sequence(period, "_last"))
    )
    return filled.select(
        col("_period").alias(period_col),
        *(
            when(col("_period") == period, col(name)).otherwise(0).alias(name)
            for name in totals.columns
            if name != period_col
        ),
    )
