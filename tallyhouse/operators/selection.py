"""First, last and top-N row selection for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct


def get_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key, with optional per-key aggregates. Nulls compare equal.

    Uses an aggregate rather than a window, so each task keeps one row per key before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in aggs
    ]
    first_row = min_by(struct(*value_cols), struct(*order)).alias("_first")
    agg_cols = [expr.alias(name) for name, expr in aggs.items()]
    return (
        df.groupBy(*key_cols)
        .agg(first_row, *agg_cols)
        .select(*key_cols, "_first.*", *aggs)
    )


def get_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key; see :func:`get_first_per_key`."""
    value_cols = [name for name in df.columns if name not in key_cols]
    last_row = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return df.groupBy(*key_cols).agg(last_row).select(*key_cols, "_last.*")


def get_top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, with their 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle (for ``n`` up to 1,000 by default),
    so a skewed group shuffles ``n`` rows per task rather than all of its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
