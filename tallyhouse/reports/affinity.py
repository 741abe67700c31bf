"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.baskets import (
    build_memberships,
    count_neighbours,
    encode_membership_ids,
    compute_page_rank,
    build_connectivity_edges,
    find_frequent_pairs,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.tables import Tables


def build_order_baskets(items: DataFrame) -> DataFrame:
    """Build order-product memberships, including orders and products missing from staging."""
    order_products = items.filter(is_non_empty("product_id")).select(
        "order_id", "product_id"
    )
    return build_memberships(order_products.toDF("basket", "item"))


def find_product_pairs(items: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two baskets, with their lift."""
    memberships = build_order_baskets(items)
    basket_count = memberships.agg(count_distinct("basket")).scalar()
    lift_denominator = col("baskets").cast("double") * col("partner_baskets")
    return find_frequent_pairs(memberships).select(
        col("item").alias("product_a"),
        col("partner").alias("product_b"),
        col("shared").alias("shared_orders"),
        col("baskets").alias("orders_a"),
        col("partner_baskets").alias("orders_b"),
        (col("shared").cast("double") * basket_count / lift_denominator).alias("lift"),
    )


def find_product_families(items: DataFrame) -> DataFrame:
    """Return each product with the ID and size of its family.

    A family is a connected component of the co-purchase graph, identified by its smallest
    product ID.
    """
    memberships = build_order_baskets(items)
    components = find_connected_components(
        build_connectivity_edges(memberships), "item", "partner"
    )
    labelled_products = (
        memberships.select(col("item").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            col("node").alias("product_id"), coalesce("root", "node").alias("family_id")
        )
    )
    non_root_counts = components.groupBy(col("root").alias("family_id")).agg(
        count("*").alias("relatives")
    )
    return join_lookup(labelled_products, non_root_counts, "family_id").select(
        "product_id",
        "family_id",
        (coalesce("relatives", lit(0)) + 1).alias("family_size"),
    )


def compute_centrality(items: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute the degree and PageRank of each product that shares a basket with another."""
    memberships, id_mapping = encode_membership_ids(build_order_baskets(items))
    centrality = count_neighbours(memberships).join(
        compute_page_rank(memberships, iterations), "item"
    )
    return (
        id_mapping.join(centrality, "item")
        .drop("item")
        .withColumnRenamed("name", "product_id")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of products that were bought together in at least two orders."""
    return find_product_pairs(Tables(spark, data_dir).items)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: connected components linked by repeated co-purchases."""
    return find_product_families(Tables(spark, data_dir).items)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by co-purchase graph centrality to select anchor products for promotions."""
    return compute_centrality(Tables(spark, data_dir).items)
