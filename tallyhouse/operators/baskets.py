"""Exact item co-occurrence metrics that avoid enumerating every pair in every basket.

One order can contain much of the catalogue, and its pairs would outnumber all other data. Each
item's largest basket is therefore never expanded into pairs: its contribution is counted or looked
up. This is prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).

After filtering, any two items in a basket that have the same largest basket co-occur in both, so
they form a frequent pair. The larger a basket, the fewer baskets exceed it, and the smaller the
share of its candidate pairs that is discarded. Only :func:`find_frequent_pairs` enumerates these
pairs; the per-item metrics do not need them.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import Scratch, materialize

# Target candidate partners per chunk when salting a basket across tasks.
PARTNERS_PER_CHUNK = 256
# Approximate maximum partition size for memberships that are cached for repeated joins.
MEMBERSHIPS_PER_PARTITION = 1_000_000
# Target memberships per chunk when salting an item or basket across those partitions.
SPOKES_PER_CHUNK = 1024


def build_memberships(basket_items: DataFrame) -> DataFrame:
    """Deduplicate ``(basket, item)`` rows and materialize them with basket and item statistics.

    Adds the basket's ``size``, the item's number of ``baskets``, its ``largest`` basket as a
    struct of size and id, and a unique ``row_id``.
    """
    members = basket_items.select("basket", "item").distinct()
    basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = join_lookup(members, basket_sizes, "basket", "inner")
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    enriched = join_lookup(with_sizes, item_stats, "item", "inner")
    return materialize(enriched.withColumn("row_id", monotonically_increasing_id()))


def encode_membership_ids(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace item and basket ids with numeric surrogate keys, dropping single-item baskets.

    Also returns a mapping from each ``item`` to its original ``name``. The surrogate key is the
    minimum ``row_id``, which is far cheaper to shuffle than text and, unlike a hash, never collides.
    """
    multi_item = members.filter(col("size") > 1)
    basket_ids = multi_item.groupBy("basket").agg(F.min("row_id").alias("number"))
    with_basket_ids = join_lookup(multi_item, basket_ids, "basket", "inner").select(
        col("item").alias("name"), col("number").alias("basket"), "size", "row_id"
    )
    items = materialize(
        with_basket_ids.groupBy("name").agg(
            F.min("row_id").alias("item"),
            F.count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
    )
    encoded = join_lookup(with_basket_ids, items, "name", "inner").drop("name")
    return materialize(encoded), items.select("item", "name")


def find_frequent_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs ``item < partner`` that co-occur in at least two baskets.

    Columns are ``item``, ``partner``, ``shared``, ``baskets`` and ``partner_baskets``. The smaller
    of two shared baskets is neither item's largest, so the pair survives the prefix filter. The
    filter can miss only one shared basket, which is looked up separately: the smaller of the two
    items' largest baskets.
    """
    prefix = _exclude_largest_basket(members)
    pair_cols = [
        "item",
        "baskets",
        "largest",
        "partner",
        "partner_baskets",
        "partner_largest",
    ]
    candidates = (
        _salted_join_by_basket(prefix, prefix)
        .filter(col("item") < col("partner"))
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
    )
    excluded = least("largest", "partner_largest")
    probe_item = when(excluded == col("largest"), col("partner")).otherwise(col("item"))
    lookup = members.select(
        "basket", col("item").alias("visitor"), lit(1).alias("present")
    )
    probed = join_lookup(
        candidates.withColumns({"basket": excluded["basket"], "visitor": probe_item}),
        lookup,
        ["basket", "visitor"],
    )
    return (
        probed.withColumn("shared", col("shared") + coalesce("present", lit(0)))
        .filter(col("shared") >= 2)
        .select("item", "partner", "shared", "baskets", "partner_baskets")
    )


def build_connectivity_edges(members: DataFrame) -> DataFrame:
    """Build sparse (``item``, ``partner``) edges with the same connectivity as the frequent pairs.

    Each pair from :func:`find_frequent_pairs` lies on a four-cycle in the bipartite item-basket
    graph. Each cycle is found from its highest-degree node, as two paths to the opposite node
    (Chiba and Nishizeki, 1985). The cost per membership is then the smaller degree of its two
    endpoints, however large the other is.
    """
    item, basket = (
        struct(
            col(degree_col).alias("degree"),
            *(
                when(lit(name == kind), col(name)).alias(name)
                for name in ("item", "basket")
            ),
        )
        for kind, degree_col in (("item", "baskets"), ("basket", "size"))
    )
    eligible = members.filter((col("size") > 1) & (col("baskets") > 1))
    hop1 = eligible.select(greatest(item, basket), least(item, basket)).toDF(
        "top", "middle"
    )
    hop2 = eligible.select(item, basket).union(eligible.select(basket, item))
    paths = join_lookup(hop1, hop2.toDF("middle", "end"), "middle", "inner")
    paths = paths.filter(col("end") < col("top"))
    cycles = (
        paths.groupBy("top", "end")
        .agg(F.count("*").alias("paths"), F.min("middle.item").alias("least"))
        .filter(col("paths") > 1)
    )
    # If the path endpoints are baskets, link the items between them; otherwise link the endpoints.
    edge_cols = coalesce("middle.item", "top.item"), coalesce("least", "end.item")
    edges = join_lookup(paths, cycles, ["top", "end"], "inner").select(*edge_cols)
    return edges.toDF("item", "partner").distinct()


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the distinct items that co-occur with each item, omitting items that have none.

    The count is the rest of the item's largest basket plus any additional neighbours from its other
    baskets. Items with identical basket sets are deduplicated to one representative. Items with the
    same largest basket are already counted for each other, so they are never paired.
    """
    multi_item = members.filter(col("size") > 1)
    hashes = (bit_xor(xxhash64(lit(seed), "basket")) for seed in range(2))
    items = multi_item.groupBy("item", "largest").agg(
        array(*hashes).alias("basket_set")
    )
    items = materialize(items)
    canonical = items.groupBy("basket_set").agg(
        F.min("item").alias("item"), F.count("*").alias("twins")
    )
    deduped = materialize(
        join_lookup(multi_item, canonical.drop("basket_set"), "item", "inner")
    )

    is_small = col("size") <= PARTNERS_PER_CHUNK
    pair_cols = ["item", "partner", "partner_twins", "largest.basket"]
    small_pairs = _pair_small_basket_items(deduped.filter(is_small)).select(*pair_cols)
    large_pairs = _pair_across_groups(deduped.filter(~is_small)).select(*pair_cols)
    lookup = deduped.select("basket", col("item").alias("partner"))
    extra_counts = (
        join_lookup(
            small_pairs.union(large_pairs).distinct(),
            lookup,
            ["basket", "partner"],
            "left_anti",
        )
        .groupBy("item")
        .agg(F.sum("partner_twins").alias("added"))
        .join(items, "item")
        .select("basket_set", "added")
    )
    total = col("largest.size") - 1 + coalesce("added", lit(0))
    return join_lookup(items, extra_counts, "basket_set").select(
        "item", total.alias("neighbours")
    )


def compute_page_rank(
    members: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each item's PageRank ``score``, weighting edges by the number of shared baskets.

    Scores propagate through baskets rather than item-to-item edges: contributions are summed per
    basket, and each item receives that sum minus its own contribution. Each iteration is linear in
    the number of memberships and shuffles only scores and their sums.
    """
    multi_item = members.filter(col("size") > 1)
    nodes = multi_item.groupBy("item", "baskets").agg(
        F.count("*").alias("degree"), F.sum(col("size") - 1).alias("strength")
    )
    contribution = col("score") / col("strength")
    incoming_score = col("pooled") - col("degree") * contribution
    with (
        Scratch(members.sparkSession) as scratch,
        _membership_joiner(multi_item, "item", "baskets") as join_on_item,
        _membership_joiner(multi_item, "basket", "size") as join_on_basket,
    ):
        nodes = scratch.materialize(nodes)
        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        for _ in range(iterations):
            per_basket = (
                join_on_item(
                    scores.select("item", "baskets", contribution.alias("sent"))
                )
                .groupBy("basket", "size")
                .agg(F.sum("sent").alias("pooled"))
            )
            totals = (
                join_on_basket(per_basket)
                .groupBy("item")
                .agg(F.sum("pooled").alias("pooled"))
            )
            scores = scratch.materialize(
                scores.join(totals.hint("merge"), "item")
                .withColumn(
                    "score", (1 - damping) * uniform_score + damping * incoming_score
                )
                .drop("pooled")
            )
        return materialize(scores.select("item", "score"))


@contextmanager
def _membership_joiner(
    members: DataFrame, key: str, count: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins rows to their memberships, which are shuffled once and cached.

    Input rows need the join ``key`` and its membership ``count``, which sets the number of salts.
    """
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, members.count() // MEMBERSHIPS_PER_PARTITION + 1)
    num_salts = ceil(col(count) / SPOKES_PER_CHUNK)
    join_keys = [key, "chunk"]
    salt = pmod(xxhash64("row_id"), num_salts).alias("chunk")
    salted = members.select("item", "baskets", "basket", "size", salt).drop(count)
    salted = (
        salted.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join_memberships(df: DataFrame) -> DataFrame:
        replicated = df.withColumn("chunk", explode(sequence(lit(0), num_salts - 1)))
        return salted.join(replicated.drop(count).hint("merge"), join_keys)

    try:
        # Joins can reuse a cached DataFrame's partitioning only once the cache is populated.
        salted.count()
        yield join_memberships
    finally:
        salted.unpersist()


def _exclude_largest_basket(members: DataFrame) -> DataFrame:
    return members.filter((col("basket") != col("largest.basket")) & (col("size") > 1))


def _salted_join_by_basket(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Join two sets of memberships on basket, salting the join key to split large baskets."""
    num_salts = ceil(col("size") / PARTNERS_PER_CHUNK)
    salted_partners = partners.select(
        "basket",
        pmod(xxhash64("item"), num_salts).alias("chunk"),
        col("item").alias("partner"),
        col("baskets").alias("partner_baskets"),
        col("largest").alias("partner_largest"),
    )
    replicated_items = items.withColumn(
        "chunk", explode(sequence(lit(0), num_salts - 1))
    )
    return replicated_items.join(salted_partners, ["basket", "chunk"])


def _pair_small_basket_items(members: DataFrame) -> DataFrame:
    """Pair items like :func:`_pair_across_groups` in one shuffle, for baskets that fit in a row."""
    basket_items = collect_list(struct("item", "largest", "twins")).alias("contents")
    return (
        members.groupBy("basket")
        .agg(basket_items)
        .select("basket", "contents", inline("contents"))
        .filter(col("basket") != col("largest.basket"))
        .select("item", "largest", inline("contents"))
        .toDF("item", "largest", "partner", "partner_largest", "partner_twins")
        .filter(col("largest") != col("partner_largest"))
    )


def _pair_across_groups(members: DataFrame) -> DataFrame:
    """Pair each item, in all but its largest basket, with items whose largest basket differs.

    Items in a basket are grouped by their largest basket. Groups are paired first, and large
    partner groups are salted across multiple join keys.
    """
    keys = ["basket", "largest"]
    num_salts = ceil(F.count("*") / PARTNERS_PER_CHUNK).alias("chunks")
    groups = members.groupBy(*keys).agg(num_salts)
    partner_names = {
        "largest": "partner_largest",
        "item": "partner",
        "twins": "partner_twins",
    }
    prefix_groups = groups.filter(col("basket") != col("largest.basket")).select(*keys)
    group_pairs = (
        join_lookup(
            prefix_groups, groups.withColumnsRenamed(partner_names), "basket", "inner"
        )
        .filter(col("largest") != col("partner_largest"))
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
    )
    salt = pmod(xxhash64("item"), "chunks").alias("chunk")
    partners = join_lookup(members, groups, keys, "inner").select(
        *keys, "item", "twins", salt
    )
    replicated = join_lookup(members, group_pairs, keys, "inner")
    join_keys = ["basket", "partner_largest", "chunk"]
    return join_lookup(
        replicated, partners.withColumnsRenamed(partner_names), join_keys, "inner"
    )
