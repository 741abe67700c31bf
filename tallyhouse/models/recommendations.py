"""Recommend products to each buyer using association rules.

A rule links two products that co-occur in at least two orders. Its strength is its smoothed
confidence: the fraction of the antecedent's orders that contain both. Popularity is modelled as a
rule with a wildcard antecedent that matches every buyer. A product's score is the strength of its
strongest rule for that buyer.

All orders are counted in full, but only pairs that co-occur in a regular order get explicit rules.
Products that appear in exactly the same bulk orders are grouped, and one rule between two groups
covers all their product pairs. If a group rule underestimates a pair, that pair also has a stronger
explicit rule, which takes precedence.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.functions.text import is_non_empty
from tallyhouse.functions.times import calendar_date
from tallyhouse.operators.baskets import build_memberships, find_frequent_pairs
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_top_ranked, join_lookup
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.parallel import run_in_parallel
from tallyhouse.operators.selection import get_top_n_per_group
from tallyhouse.reports.affinity import build_order_baskets
from tallyhouse.schema import Field, TableSpec, text
from tallyhouse.sources.scratch import materialize, resolve_output_root
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import get_sales_lines

logger = logging.getLogger(__name__)

# Purchases made on or after this date are held out for testing.
TEST_START_DATE = date(2024, 7, 1)
# Smoothing term added to every rule's denominator to down-weight rarely sold products.
SHRINKAGE = 10
# Orders with more products than this are bulk orders. Affects performance only, not results.
ORDINARY_SIZE = 256
# Antecedent of the popularity rules. Product IDs are never empty, so it cannot collide with one.
WILDCARD_ANTECEDENT = ""
# Number of top popularity rules to broadcast. Buyers who need more fall back to a shuffle join.
POPULAR_HEAD = 10_000

SUGGESTIONS = TableSpec(
    "product_suggestions",
    (text("user_name"), Field("place", "int"), text("product_id")),
    key=("user_name", "place"),
)
_PURCHASE_KEY = ["user_name", "product_id"]


@dataclass(frozen=True)
class ProductGroupRules:
    """Rules between groups of products with identical bulk orders, keyed by smallest product ID.

    Attributes:
        members: each ``product_id`` with its ``baskets`` count, ``group`` and ``rank`` by ID.
        links: the number of bulk orders ``shared`` by a ``group`` and a ``partner`` group, with its
            ``rank`` within the group.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class AssociationRules:
    """The model's complete rule set.

    Attributes:
        listed: explicit rules from ``antecedent`` to ``product_id``, with their ``strength`` and
            ``rank`` within the antecedent.
        of_twins: group rules mined from bulk orders, or None if there are no bulk orders.
    """

    listed: DataFrame
    of_twins: ProductGroupRules | None = None

    @property
    def popular(self) -> DataFrame:
        return self.listed.filter(col("antecedent") == WILDCARD_ANTECEDENT)


def mine_association_rules(lines: DataFrame, purchases: DataFrame) -> AssociationRules:
    """Mine rules for products that were repeatedly bought together, plus popularity rules."""
    basket_items = build_order_baskets(lines).filter(
        (col("size") > 1) & (col("baskets") > 1)
    )
    is_bulk = col("size") > ORDINARY_SIZE
    bulk_items = basket_items.filter(is_bulk)
    pair_rules = _symmetrize_pairs(
        _count_regular_order_pairs(basket_items.filter(~is_bulk), bulk_items)
    )
    pair_rules = pair_rules.select("item", "partner", _rule_strength())

    total_buyers = purchases.agg(count_distinct("user_name")).scalar()
    buyer_counts = purchases.groupBy("product_id").count()
    popularity_rules = buyer_counts.select(
        lit(WILDCARD_ANTECEDENT), "product_id", col("count") / total_buyers
    )
    explicit_rules = pair_rules.union(popularity_rules).toDF(
        "antecedent", "product_id", "strength"
    )
    explicit_rules = _rank_within_group(
        explicit_rules, "antecedent", "strength", "product_id"
    )
    return AssociationRules(
        explicit_rules, None if bulk_items.isEmpty() else _build_group_rules(bulk_items)
    )


def recommend_products(
    purchases: DataFrame, rules: AssociationRules, count: int = 5
) -> DataFrame:
    """Return each buyer's top ``count`` products, excluding those already purchased.

    For a buyer with n purchased products, the top n + ``count`` rules of any antecedent include
    ``count`` unpurchased products. Lower-ranked rules cannot change the result, so they are pruned.
    """
    rank_limits = purchases.groupBy("user_name").agg(
        (F.count("*") + count).alias("depth")
    )
    product_antecedents = join_lookup(
        purchases, rank_limits, "user_name"
    ).withColumnRenamed("product_id", "antecedent")
    wildcard_antecedents = rank_limits.withColumn(
        "antecedent", lit(WILDCARD_ANTECEDENT)
    )

    # Every buyer needs the top popularity rules, so broadcast them to avoid shuffling the buyers.
    top_popularity_rules = broadcast(rules.popular.filter(col("rank") <= POPULAR_HEAD))
    within_broadcast_limit = col("depth") <= POPULAR_HEAD
    remaining_antecedents = product_antecedents.unionByName(
        wildcard_antecedents.filter(~within_broadcast_limit)
    )
    candidates = [
        join_top_ranked(
            wildcard_antecedents.filter(within_broadcast_limit),
            top_popularity_rules,
            "antecedent",
        ),
        _join_ranked_lists(remaining_antecedents, rules.listed, "antecedent"),
    ]
    if rules.of_twins:
        candidates.append(_get_group_rule_candidates(purchases, rules.of_twins, count))

    unpurchased = (
        union_all([*candidates, purchases.withColumn("is_owned", lit(True))])
        .groupBy(*_PURCHASE_KEY)
        .agg(
            F.max("strength").alias("strength"),
            F.count("is_owned").alias("times_owned"),
        )
        .filter(col("times_owned") == 0)
    )
    top_products = get_top_n_per_group(
        unpurchased, ["user_name"], [desc("strength"), "product_id"], count
    )
    return top_products.select(*SUGGESTIONS.columns)


def count_hits(recommendations: DataFrame, test_lines: DataFrame) -> int:
    """Count the buyers who later purchased at least one of their recommended products."""
    hits = recommendations.join(
        test_lines.select(*_PURCHASE_KEY).distinct(), _PURCHASE_KEY
    )
    return hits.select("user_name").distinct().count()


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Publish five recommendations per buyer, trained on purchases made before ``test_from``.

    The commit note records their hit count on later purchases alongside a popularity baseline.
    """
    tables = Tables(spark, data_dir)
    is_test = (calendar_date("ordered_at") >= lit(test_from)).alias("is_later")
    lines = materialize(
        get_sales_lines(tables.items, tables.orders)
        .filter(is_non_empty("user_name") & is_non_empty("product_id"))
        .select("order_id", *_PURCHASE_KEY, is_test)
    )
    train_lines = lines.filter(~col("is_later"))
    test_lines = lines.filter("is_later")
    purchases = materialize(train_lines.select(*_PURCHASE_KEY).distinct())
    rules = mine_association_rules(train_lines, purchases)

    store = TableStore(spark, resolve_output_root(spark, output_dir), SUGGESTIONS.name)
    staged_folders = [store.write(SUGGESTIONS, recommend_products(purchases, rules))]
    returning_buyer_purchases = join_lookup(
        purchases, test_lines.select("user_name").distinct(), "user_name", "left_semi"
    )
    popularity_baseline = recommend_products(
        returning_buyer_purchases, AssociationRules(rules.popular)
    )
    hits, popularity_hits = run_in_parallel(
        spark,
        lambda recommendations: count_hits(recommendations, test_lines),
        [store.read(SUGGESTIONS, staged_folders), popularity_baseline],
    )
    metrics = {"hits": hits, "popularity_hits": popularity_hits}
    store.commit(replace={SUGGESTIONS: staged_folders}, note=metrics)
    logger.info("saved %s: %s", SUGGESTIONS.name, metrics)
    return store.read(SUGGESTIONS)


def _count_regular_order_pairs(
    regular_items: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Count the ``shared`` orders, of any size, for pairs that co-occur in a regular order.

    Only pairs with at least two shared orders are returned. The less frequent product of a pair is
    its ``item``, whose bulk orders are searched for the partner.
    """
    partner_renames = {"item": "partner", "baskets": "partner_baskets"}
    pair_columns = [*partner_renames, *partner_renames.values()]
    regular_items = regular_items.select("basket", *partner_renames)
    bulk_items = bulk_items.select("basket", "item")
    is_less_frequent = (col("baskets") < col("partner_baskets")) | (
        (col("baskets") == col("partner_baskets")) & (col("item") < col("partner"))
    )
    regular_pairs = join_lookup(
        regular_items,
        regular_items.withColumnsRenamed(partner_renames),
        "basket",
        "inner",
    )
    regular_pairs = regular_pairs.filter(is_less_frequent).select(*pair_columns)
    candidate_pairs = join_lookup(
        regular_pairs, bulk_items.select("item").distinct(), "item", "left_semi"
    ).distinct()
    candidate_baskets = join_lookup(candidate_pairs, bulk_items, "item", "inner")
    bulk_pairs = join_lookup(
        candidate_baskets,
        bulk_items.withColumnsRenamed(partner_renames),
        ["basket", "partner"],
        "left_semi",
    )
    return (
        regular_pairs.union(bulk_pairs.select(*pair_columns))
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") > 1)
    )


def _build_group_rules(bulk_items: DataFrame) -> ProductGroupRules:
    """Group products with identical bulk orders and mine pairs of group representatives."""
    hashes = (bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2))
    products = bulk_items.groupBy(col("item").alias("product_id"), "baskets").agg(
        array(*hashes).alias("basket_set"), F.count("*").alias("shared")
    )
    products = products.filter(col("shared") > 1)
    groups = products.groupBy("basket_set").agg(F.min("product_id").alias("group"))
    products = materialize(join_lookup(products, groups, "basket_set", "inner"))

    representatives = products.filter(col("product_id") == col("group"))
    representative_items = join_lookup(
        bulk_items,
        representatives.select(col("group").alias("item")),
        "item",
        "left_semi",
    )
    cross_group_pairs = _symmetrize_pairs(
        find_frequent_pairs(build_memberships(representative_items))
    ).select("item", "partner", "shared")
    within_group_pairs = representatives.select(
        "group", col("group").alias("partner"), "shared"
    )
    members = products.select("product_id", "baskets", "group")
    return ProductGroupRules(
        materialize(with_row_number(members, "rank", ["product_id"], ["group"])),
        _rank_within_group(
            within_group_pairs.union(cross_group_pairs), "group", "shared", "partner"
        ),
    )


def _get_group_rule_candidates(
    purchases: DataFrame, rules: ProductGroupRules, count: int
) -> DataFrame:
    """Return candidates with their ``strength``, including each buyer's top ``count`` new products.

    For a buyer who purchased from n groups, a group's top n + ``count`` links include ``count``
    groups they never purchased from. Products in a group have the same score, so only its first
    unpurchased products can be recommended.
    """
    purchased_groups = materialize(
        join_lookup(purchases, rules.members, "product_id", "inner")
        .groupBy("user_name", "group")
        .agg(F.min("baskets").alias("baskets"), F.count("*").alias("held"))
    )
    rank_limits = purchased_groups.groupBy("user_name").agg(
        (F.count("*") + count).alias("depth")
    )
    candidate_groups = (
        _join_ranked_lists(
            join_lookup(purchased_groups, rank_limits, "user_name"),
            rules.links,
            "group",
        )
        .groupBy("user_name", col("partner").alias("group"))
        .agg(F.max(_rule_strength()).alias("strength"))
    )
    candidate_groups = join_lookup(
        candidate_groups, purchased_groups.drop("baskets"), ["user_name", "group"]
    )
    candidate_groups = candidate_groups.withColumn(
        "depth", coalesce("held", lit(0)) + count
    )
    return _join_ranked_lists(candidate_groups, rules.members, "group").select(
        *_PURCHASE_KEY, "strength"
    )


def _rule_strength() -> Column:
    return col("shared") / (col("baskets") + SHRINKAGE)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit pairs in both directions: ``shared``, ``item``, ``partner`` and item's ``baskets``."""
    reverse_mapping = {
        "item": "partner",
        "partner": "item",
        "baskets": "partner_baskets",
    }
    reversed_pair = struct(
        *(col(source).alias(name) for name, source in reverse_mapping.items())
    )
    return pairs.select(
        "shared", inline(array(struct(*reverse_mapping), reversed_pair))
    )


def _rank_within_group(
    rows: DataFrame, group: str, score_column: str, tie_breaker: str
) -> DataFrame:
    """Add each row's ``rank`` within its group, ordered by ``score_column`` descending."""
    rows = materialize(rows).withColumn("descending", -col(score_column))
    ranked = with_row_number(rows, "rank", ["descending", tie_breaker], [group])
    return materialize(ranked.drop("descending"))


def _join_ranked_lists(
    rows: DataFrame, ranked_lists: DataFrame, join_key: str
) -> DataFrame:
    """Join each row to the top ``depth`` entries of its ranked list, capped at the list length."""
    lengths = ranked_lists.groupBy(join_key).agg(F.max("rank").alias("length"))
    rows = join_lookup(rows, lengths, join_key, "inner").withColumn(
        "depth", least("depth", "length")
    )
    return join_top_ranked(rows, ranked_lists, join_key)
