"""A sales cube with configurable dimensions and filters for dashboard slicers."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    lit,
    struct,
    when,
    year,
)

from tallyhouse.functions.dates import season
from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import underscores_to_spaces
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import (
    get_dated_orders,
    with_category,
    with_seller_state,
    with_user_state,
)

# Dimensions to group or filter by, at order grain and line-item grain.
ORDER_DIMENSIONS = (
    "order_year",
    "season",
    "month_number",
    "order_status",
    "user_state",
)
LINE_DIMENSIONS = ("category", "seller_state")
# An order can have several payment types, so this column supports filtering but not grouping.
PAYMENT_FILTER = "payment_type"

_LINE_MEASURES = ("line_count", "revenue", "shipping")

Filters = Mapping[str, Collection]


def build_sales_cube(tables: Tables, by: Sequence[str], filters: Filters) -> DataFrame:
    """Aggregate line count, distinct orders, revenue and shipping for every subset of ``by``.

    ``filters`` maps a dimension or ``payment_type`` to its allowed values. ``rolled_up`` is a
    bitmask with one bit set per rolled-up column; the last column is the least significant bit.
    Only the tables required by the selected columns are read.
    """
    dimensions = {*ORDER_DIMENSIONS, *LINE_DIMENSIONS}
    if unknown_columns := (set(by) - dimensions) | (
        set(filters) - dimensions - {PAYMENT_FILTER}
    ):
        raise ValueError(f"cannot slice sales by {sorted(unknown_columns)}")
    if not by:
        raise ValueError("name at least one column to group by")
    order_dimensions = [name for name in by if name in ORDER_DIMENSIONS]
    line_dimensions = [name for name in by if name in LINE_DIMENSIONS]

    def get_grouping_bit(name: str) -> int:
        return 1 << (len(by) - 1 - by.index(name))

    def build_line_grouping(grouping_set: Sequence[str]) -> Column:
        grouping_id = lit(
            sum(
                get_grouping_bit(name)
                for name in line_dimensions
                if name not in grouping_set
            )
        ).alias("line_level")
        values = (
            when(lit(name in grouping_set), col(name)).alias(name)
            for name in line_dimensions
        )
        return struct(grouping_id, *values)

    # Pre-aggregation leaves few rows per order regardless of its line count. This avoids skew, so
    # the join, distinct order count and payment filter can share one partitioning.
    required_columns = {*by, *filters}
    measure_sums = [F.sum(name).alias(name) for name in _LINE_MEASURES]
    totals = _aggregate_lines(tables, required_columns, filters, line_dimensions)
    line_groupings = inline(
        array(
            *map(build_line_grouping, _build_grouping_sets(line_dimensions, always=[]))
        )
    )
    partial_cube = (
        totals.join(_filter_orders(tables, required_columns, filters), "order_id")
        .select("order_id", *order_dimensions, *_LINE_MEASURES, line_groupings)
        .groupBy("order_id", "line_level", *by)
        .agg(*measure_sums)
        .groupBy("line_level", *by)
        .agg(count("*").alias("order_count"), *measure_sums)
    )
    # Distinct order counts are additive across order-level dimensions, so those subtotals are
    # rolled up from the small partial cube.
    order_grouping_id = sum(
        (grouping(name) * get_grouping_bit(name) for name in order_dimensions), lit(0)
    )
    measures = ["line_count", "order_count", "revenue", "shipping"]
    return (
        partial_cube.groupingSets(
            _build_grouping_sets(
                order_dimensions, always=[*line_dimensions, "line_level"]
            ),
            *by,
            "line_level",
        )
        .agg(
            order_grouping_id.alias("order_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            (col("line_level") + col("order_level")).alias("rolled_up"), *by, *measures
        )
    )


def _build_grouping_sets(
    columns: Sequence[str], always: Sequence[str]
) -> list[list[str]]:
    grouping_sets = [list(always)]
    for name in columns:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    return grouping_sets


def _filter_orders(
    tables: Tables, required_columns: set[str], filters: Filters
) -> DataFrame:
    month = F.month("ordered_at")
    orders = get_dated_orders(tables.orders).withColumns(
        {
            "order_year": year("ordered_at"),
            "season": season(month),
            "month_number": month,
        }
    )
    if "user_state" in required_columns:
        orders = with_user_state(orders, tables.users)
    orders = _apply_filters(orders, ORDER_DIMENSIONS, filters)
    if PAYMENT_FILTER in required_columns:
        payments = tables.payments.withColumn(
            PAYMENT_FILTER, underscores_to_spaces("payment_type")
        )
        matching_order_ids = (
            _apply_filters(payments, [PAYMENT_FILTER], filters)
            .select("order_id")
            .distinct()
        )
        orders = orders.join(matching_order_ids, "order_id")
    return orders


def _aggregate_lines(
    tables: Tables,
    required_columns: set[str],
    filters: Filters,
    line_dimensions: Sequence[str],
) -> DataFrame:
    lines = tables.items
    if "category" in required_columns:
        lines = with_category(lines, tables.products)
    if "seller_state" in required_columns:
        lines = with_seller_state(lines, tables.sellers)
    totals = _apply_filters(lines, LINE_DIMENSIONS, filters).groupBy(
        "order_id", *line_dimensions
    )
    totals = totals.agg(count("*"), total("price"), total("shipping_cost"))
    return totals.toDF("order_id", *line_dimensions, *_LINE_MEASURES)


def _apply_filters(
    df: DataFrame, filter_columns: Sequence[str], filters: Filters
) -> DataFrame:
    for name in filter_columns:
        if name in filters:
            column, values = col(name), list(filters[name])
            df = df.filter(column.isin(values) | (column.isNull() & (None in values)))
    return df


def slice_sales(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("season", "category", "user_state"),
    filters: Filters | None = None,
) -> DataFrame:
    """Build the sales cube for dashboard slicers, filtered to credit card orders by default."""
    if filters is None:
        filters = {PAYMENT_FILTER: ["credit card"]}
    return build_sales_cube(Tables(spark, data_dir), by, filters)
