"""Sales and seasonality reports by product category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    desc,
    lit,
    row_number,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.functions.dates import season
from tallyhouse.functions.numbers import total
from tallyhouse.operators.frames import grand_total
from tallyhouse.operators.selection import get_top_n_per_group
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import get_sales_lines, with_category

_MONTH_NUMBERS = range(1, 13)


def compute_category_totals(
    lines: DataFrame, products: DataFrame, **by: Column
) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by category and any grouping columns in ``by``.

    Lines are pre-aggregated by product before joining ``products`` to avoid skew from best sellers.
    """
    product_totals = (
        lines.withColumns(by)
        .groupBy("product_id", *by)
        .agg(F.count("*").alias("line_count"), total("price").alias("revenue"))
    )
    return (
        with_category(product_totals, products)
        .groupBy("category", *by)
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))
    )


def compute_monthly_category_shares(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line count, revenue and share of category revenue per category and month of year."""
    revenue = col("revenue")
    category_revenue = F.sum(revenue).over(Window.partitionBy("category"))
    return compute_category_totals(
        lines, products, month_number=F.month("ordered_at")
    ).select(
        "category",
        "month_number",
        season(col("month_number")).alias("season"),
        "line_count",
        revenue,
        try_divide(revenue, category_revenue).alias("category_share"),
    )


def get_top_categories(
    lines: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` categories by revenue, with their share of total revenue."""
    category_totals = materialize(compute_category_totals(lines, products))
    sort_order = [desc("revenue"), "category"]
    share = try_divide("revenue", grand_total(category_totals, "revenue"))
    return (
        category_totals.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "*",
            share.alias("revenue_share"),
        )
    )


def compute_seasonality_profiles(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's peak month and seasonal similarity to the other categories.

    ``similarity`` is the Pearson correlation between the category's 12 monthly line counts and
    those of all other categories combined.
    """
    line_count = col("line_count")
    monthly_counts = [
        total(when(col("month") == month, line_count)) for month in _MONTH_NUMBERS
    ]
    profiles = materialize(
        compute_category_totals(lines, products, month=F.month("ordered_at"))
        .groupBy("category")
        .agg(F.sum(line_count).alias("line_count"), array(*monthly_counts).alias("own"))
    )
    category_counts = col("own")
    other_counts = col("others")
    overall_counts = profiles.agg(
        array(*(F.sum(category_counts[month - 1]) for month in _MONTH_NUMBERS))
    ).scalar()
    variance_product = _co_moment(category_counts, category_counts) * _co_moment(
        other_counts, other_counts
    )
    return (
        profiles.withColumn("overall", overall_counts)
        .withColumn(
            "others",
            zip_with(
                "overall", category_counts, lambda overall, count: overall - count
            ),
        )
        .select(
            "category",
            "line_count",
            array_position(category_counts, array_max(category_counts))
            .cast("int")
            .alias("peak_month"),
            (array_max(category_counts) * 12 / col("line_count")).alias("peak_ratio"),
            try_divide(
                _co_moment(category_counts, other_counts), sqrt(variance_product)
            ).alias("similarity"),
        )
    )


def _co_moment(left: Column, right: Column) -> Column:
    """Return the scaled covariance of two monthly count arrays; exactly 0 if either is constant."""

    def compute_deviations(monthly_counts: Column) -> Column:
        total_count = aggregate(
            monthly_counts, lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return transform(
            monthly_counts, lambda count: (count * 12 - total_count).cast("double")
        )

    deviation_products = zip_with(
        compute_deviations(left), compute_deviations(right), lambda a, b: a * b
    )
    return aggregate(deviation_products, lit(0.0), lambda acc, x: acc + x)


def find_fall_revenue_shortfalls(
    lines: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` categories by fall revenue shortfall per ``user_state``.

    The shortfall is how far fall revenue is below the mean of the other three seasons.
    """
    group_exprs = {
        "user_state": col("user_state"),
        "in_fall": season(F.month("ordered_at")) == "Fall",
    }
    is_fall = col("in_fall")
    revenue = col("revenue")
    scaled_shortfall = col("other_revenue") - 3 * col("fall_revenue")
    shortfalls = (
        compute_category_totals(lines, products, **group_exprs)
        .groupBy("user_state", "category")
        .agg(
            total(when(is_fall, revenue)).alias("fall_revenue"),
            total(when(~is_fall, revenue)).alias("other_revenue"),
        )
        .filter(scaled_shortfall > 0)
    )
    return get_top_n_per_group(
        shortfalls, ["user_state"], [scaled_shortfall.desc(), "category"], top_n
    ).select(
        *("user_state", "place", "category", "fall_revenue", "other_revenue"),
        (scaled_shortfall / 3).alias("shortfall"),
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's sales distribution by month and season."""
    tables = Tables(spark, data_dir)
    return compute_monthly_category_shares(
        get_sales_lines(tables.items, tables.orders), tables.products
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three categories by revenue."""
    tables = Tables(spark, data_dir)
    return get_top_categories(
        get_sales_lines(tables.items, tables.orders), tables.products
    )


def category_shape_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether categories share a seasonal pattern and differ mainly in scale."""
    tables = Tables(spark, data_dir)
    return compute_seasonality_profiles(
        get_sales_lines(tables.items, tables.orders), tables.products
    )


def fall_growth_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three categories with the most fall sales growth potential per buyer state."""
    tables = Tables(spark, data_dir)
    return find_fall_revenue_shortfalls(
        get_sales_lines(tables.items, tables.orders, tables.users), tables.products
    )
