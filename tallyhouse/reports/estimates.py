"""Approximate aggregations that use mergeable sketches to avoid large shuffles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    year,
)

from tallyhouse.functions.text import is_non_empty
from tallyhouse.schema import Field, TableSpec, text
from tallyhouse.sources.store import publish
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import (
    get_delivered_orders,
    get_sales_lines,
    with_category,
    with_user_state,
)

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
# Tracking this many IDs bounds the frequent-items sketch's count error at 0.05% of all rows.
MAX_TRACKED_IDS = 6000
# Minimum share of all lines needed to report an ID. Set below 0.5% by more than the sketch error.
HEAVY_HITTER_THRESHOLD = 0.0045
# Per-task sketches are merged in this many groups first, so that no task merges them all.
MERGE_GROUPS = 256

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    (
        text("category"),
        Field("order_year", "int"),
        Field("line_count", "bigint"),
        Field("buyer_sketch", "binary"),
    ),
    key=("category", "order_year"),
)


def build_buyer_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers for each category and year."""
    return (
        with_category(lines.filter(is_non_empty("user_name")), products)
        .groupBy("category", year("ordered_at").alias("order_year"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("user_name", BUYER_SKETCH_BITS).alias("buyer_sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and year, with all subtotals, by merging sketches."""
    return (
        sketches.cube(*BUYER_SKETCHES.key)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyer_sketch")).alias("buyers"),
        )
        .select("rolled_up", *BUYER_SKETCHES.key, "line_count", "buyers")
    )


def estimate_delivery_quantiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery times in minutes per buyer state."""
    estimates = percentile_approx(
        "delivery_minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_user_state(get_delivered_orders(orders), users)
        .groupBy("user_state")
        .agg(
            count("*").alias("deliveries"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(items: DataFrame) -> DataFrame:
    """Find every seller and product that appears on at least 0.5% of all order lines.

    Counts are estimated in a single scan, without shuffling by ID.
    """
    entity_cols = {"seller": "seller_id", "product": "product_id"}

    def call_approx_top_k(operation: str, column: str) -> Column:
        return call_function(
            f"approx_top_k_{operation}", col(column), lit(MAX_TRACKED_IDS)
        )

    partial_sketches = items.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        count("*").alias("total_lines"),
        *(
            call_approx_top_k("accumulate", column).alias(entity)
            for entity, column in entity_cols.items()
        ),
    )
    # Group by a constant so that empty input yields no rows instead of an unusable sketch.
    merged_sketches = partial_sketches.groupBy(lit("all")).agg(
        F.sum("total_lines").alias("total_lines"),
        *(call_approx_top_k("combine", entity).alias(entity) for entity in entity_cols),
    )
    top_k_by_entity = map_from_arrays(
        lit(list(entity_cols)),
        array(*(call_approx_top_k("estimate", entity) for entity in entity_cols)),
    )
    return (
        merged_sketches.select(
            explode(top_k_by_entity).alias("kind", "leaders"), "total_lines"
        )
        .select(
            "kind", inline("leaders").alias("entity_id", "line_estimate"), "total_lines"
        )
        .filter(col("entity_id").isNotNull())
        .filter(col("line_estimate") >= col("total_lines") * HEAVY_HITTER_THRESHOLD)
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``buyer_sketches`` table and estimate distinct buyers by category and year."""
    tables = Tables(spark, data_dir)
    sketches = build_buyer_sketches(
        get_sales_lines(tables.items, tables.orders), tables.products
    )
    return estimate_distinct_buyers(publish(BUYER_SKETCHES, sketches, output_dir))


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per buyer state."""
    tables = Tables(spark, data_dir)
    return estimate_delivery_quantiles(tables.orders, tables.users)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products that account for a large share of all order lines."""
    return find_heavy_hitters(Tables(spark, data_dir).items)
