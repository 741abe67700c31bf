"""Test generic operators against window and pure-Python references, using data with one hot key."""

import random
import statistics
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    md5,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.operators import baskets
from tallyhouse.operators.bloom import BloomTable
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import join_top_ranked, join_lookup
from tallyhouse.operators.medians import with_exact_median
from tallyhouse.operators.ordering import RangePartitioner, with_window_columns
from tallyhouse.operators.selection import get_top_n_per_group
from tallyhouse.operators.series import fill_gaps
from tests.support.tables import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, with a third in one hot group and a sixth in the null group."""
    row_id = col("id")
    group = when(row_id % 3 == 0, "hot 📦").when(
        row_id % 6 != 1, (row_id % 997).cast("string")
    )
    value = when(row_id % 7 != 0, xxhash64(row_id) % 1000)
    return spark.range(30_000, numPartitions=12).select(
        group.alias("group"),
        md5(row_id.cast("string")).alias("label"),
        value.alias("value"),
    )


@pytest.mark.parametrize(
    ("group", "is_sliced"), [([], True), (["group"], True), (["cold"], False)]
)
def test_window_columns_match_native_window(skewed, group, is_sliced):
    skewed = skewed.withColumn("cold", substring("label", 5, 2))
    value = col("value")
    amount = coalesce("value", lit(0))
    window = Window.partitionBy(*group).orderBy("label")
    expected_df = skewed.select(
        "*",
        F.sum(amount).over(window).alias("total"),
        lag(value).over(window).alias("before"),
        lead(value).over(window).alias("after"),
    )

    actual_df = with_window_columns(
        skewed,
        ["label"],
        group,
        running={"total": amount},
        previous={"before": value},
        following={"after": value},
    )

    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    assert ("_slice" in get_physical_plan(actual_df)) == is_sliced


def test_range_partitioner_splits_hot_key_evenly(skewed):
    partitioner = RangePartitioner(skewed, struct("group", "label"))

    sizes = [
        size
        for _, size in collect_sorted_tuples(
            partitioner.assign(skewed, "slice").groupBy("slice").count()
        )
    ]

    assert max(sizes) < 2.5 * statistics.mean(sizes) < 30_000 / 8


def test_range_partitioner_is_deterministic(skewed):
    first, second = (RangePartitioner(skewed, struct("label")) for _ in range(2))

    assert collect_sorted_tuples(
        first.assign(skewed, "slice")
    ) == collect_sorted_tuples(second.assign(skewed, "slice"))


@pytest.mark.parametrize("page_size", [1, 4, 7])
def test_paged_boundaries_assign_same_partitions(skewed, page_size):
    partitioner = RangePartitioner(skewed, struct("group", "label"))

    paged_df = partitioner.assign(skewed, "slice", page_size)

    assert collect_sorted_tuples(paged_df) == collect_sorted_tuples(
        partitioner.assign(skewed, "slice")
    )
    assert paged_df.columns == [*skewed.columns, "slice"]


def test_row_numbering_when_partition_count_exceeds_page_size(skewed, configure):
    configure({"spark.sql.shuffle.partitions": "100"})
    expected_df = skewed.withColumn("place", row_number().over(Window.orderBy("label")))

    numbered_df = with_window_columns(skewed, ["label"], running={"place": lit(1)})

    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(expected_df)
    assert "_page" in get_physical_plan(numbered_df)


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_lookup(skewed, skewed.groupBy("group").count(), "group")
    regrouped_df = joined_df.groupBy("group", "label").agg(F.max("count"))

    assert len(regrouped_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(regrouped_df)


def test_top_n_applies_group_limit_before_shuffle(skewed):
    top_df = get_top_n_per_group(skewed, ["group"], ["label"], 2)

    after_shuffle, before_shuffle = get_physical_plan(top_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "Window " in after_shuffle


def test_exact_medians_across_buckets(spark):
    rng = random.Random(3)
    groups = {
        None: [-(2**31), 2**31 - 1],
        "one": [5],
        "ties": [1, 1, 1, 70_000],
        "even": [rng.randrange(-(10**6), 10**6) for _ in range(500)],
        "odd": [rng.randrange(300) for _ in range(501)],
    }
    rows = [
        {"group": group, "value": value, "rows": count}
        for group, values in {**groups, "no values": [None]}.items()
        for value, count in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    summary_df = histogram_df.select("group").distinct()
    medians_df = with_exact_median(
        summary_df, histogram_df, ["group"], "value", "median"
    )

    expected = {group: statistics.median(values) for group, values in groups.items()}
    assert dict(collect_sorted_tuples(medians_df)) == {**expected, "no values": None}


def test_gaps_are_filled_with_zeros(spark):
    totals_df = spark.createDataFrame(pa.table({"day": [4, 1, 5], "orders": [7, 8, 9]}))

    assert collect_sorted_tuples(fill_gaps(totals_df, "day")) == [
        (1, 8),
        (2, 0),
        (3, 0),
        (4, 7),
        (5, 9),
    ]


def test_join_top_ranked_matches_ranks_up_to_depth(spark):
    depths_df = spark.range(1, 40).select(
        lit("a").alias("list"), col("id").alias("depth")
    )
    ranked_df = spark.range(1, 31).select(
        lit("a").alias("list"), col("id").alias("rank")
    )

    matches = collect_sorted_tuples(
        join_top_ranked(depths_df, ranked_df, "list"), "depth", "rank"
    )

    assert matches == [
        (depth, rank) for depth in range(1, 40) for rank in range(1, min(depth, 30) + 1)
    ]


def test_basket_metrics_on_large_overlapping_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PARTNERS_PER_CHUNK", 7)
    rng = random.Random(4)
    basket_items = [
        rng.sample(range(120), size) for size in (90, 60, 60, 30, *[3] * 60, 1, 1)
    ]
    rows = [
        {"basket": str(n), "item": item}
        for n, items in enumerate(basket_items)
        for item in items
    ]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(sorted(items), 2)
    )

    memberships_df = baskets.build_memberships(
        spark.createDataFrame(pa.Table.from_pylist(rows * 2))
    )

    expected_pairs = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert (
        collect_sorted_tuples(
            baskets.find_frequent_pairs(memberships_df), "item", "partner", "shared"
        )
        == expected_pairs
    )
    neighbour_counts = Counter(item for pair in pair_counts for item in pair)
    assert (
        dict(collect_sorted_tuples(baskets.count_neighbours(memberships_df)))
        == neighbour_counts
    )
    edges_df = baskets.build_connectivity_edges(memberships_df)
    pairs_df = baskets.find_frequent_pairs(memberships_df)
    components = [
        collect_sorted_tuples(find_connected_components(df, "item", "partner"))
        for df in (edges_df, pairs_df)
    ]
    assert components[0] == components[1]


def test_metrics_on_encoded_chunked_baskets_match_reference(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PARTNERS_PER_CHUNK", 7)
    monkeypatch.setattr(baskets, "SPOKES_PER_CHUNK", 5)
    rng = random.Random(6)
    names = [f"p{i}" for i in range(60)]
    basket_items = [
        ["hot", *rng.sample(names, size)] for size in (40, 20, 7, 6, *[2] * 30, 0, 0)
    ]
    basket_items += [
        ["alone"],
        ["twin", "other twin", "p1"],
        ["twin", "other twin", "p2"],
    ]
    rows = [
        {"basket": str(n), "item": item}
        for n, items in enumerate(basket_items)
        for item in items
    ]
    edges = [pair for items in basket_items for pair in permutations(items, 2)]
    weighted_degree = Counter(item for item, _ in edges)
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(3):
        previous_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.15 / len(weighted_degree))
        for item, neighbour in edges:
            scores[neighbour] += 0.85 * previous_scores[item] / weighted_degree[item]

    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    memberships_df, item_names_df = baskets.encode_membership_ids(
        baskets.build_memberships(df)
    )

    scores_df = item_names_df.join(baskets.compute_page_rank(memberships_df, 3), "item")
    assert dict(collect_sorted_tuples(scores_df, "name", "score")) == pytest.approx(
        scores, rel=1e-12
    )
    counts_df = item_names_df.join(baskets.count_neighbours(memberships_df), "item")
    assert dict(collect_sorted_tuples(counts_df, "name", "neighbours")) == Counter(
        item for item, _ in set(edges)
    )


def test_page_rank_iteration_does_not_shuffle_memberships(spark, configure):
    """Every item is in every basket, so the memberships far outnumber the scores and sums."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    row_count = 500 * 500
    basket_items_df = spark.range(row_count).selectExpr(
        "id div 500 basket", "id % 500 item"
    )
    memberships_df = baskets.build_memberships(basket_items_df)
    jvm_context = spark.sparkContext._jsc.sc()

    def measure_total_shuffle_bytes(iterations: int) -> int:
        baskets.compute_page_rank(memberships_df, iterations).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    baseline, after_one, after_two = (
        measure_total_shuffle_bytes(iterations) for iterations in (0, 1, 2)
    )

    assert 0 < (after_two - after_one) - (after_one - baseline) < 2 * row_count


def test_large_basket_is_not_exploded_into_pairs(spark):
    """Enumerating the basket's 20 billion pairs would not finish in a reasonable time."""
    items_df = spark.range(200_000).toDF("item")
    large_df = items_df.withColumn("basket", lit("giant"))
    small_df = items_df.filter("item < 2").withColumn("basket", lit("small"))

    memberships_df = baskets.build_memberships(large_df.union(small_df))

    assert collect_sorted_tuples(
        baskets.find_frequent_pairs(memberships_df), "item", "partner", "shared"
    ) == [(0, 1, 2)]
    counts_df = baskets.count_neighbours(memberships_df).groupBy("neighbours").count()
    assert collect_sorted_tuples(counts_df) == [(199_999, 200_000)]


@pytest.mark.parametrize("own", [0, 2_000])
def test_large_overlapping_baskets_are_not_exploded_into_pairs(spark, own):
    first_df = (
        spark.range(200_000 + own).toDF("item").withColumn("basket", lit("first"))
    )
    second_df = (
        spark.range(own, 200_000 + 2 * own)
        .toDF("item")
        .withColumn("basket", lit("second"))
    )

    memberships_df = baskets.build_memberships(first_df.union(second_df))

    counts_df = baskets.count_neighbours(memberships_df).groupBy("neighbours").count()
    expected = [(199_999 + own, 2 * own), (199_999 + 2 * own, 200_000)]
    assert collect_sorted_tuples(counts_df) == [
        (degree, item_count) for degree, item_count in expected if item_count
    ]
    roots_df = find_connected_components(
        baskets.build_connectivity_edges(memberships_df), "item", "partner"
    )
    assert collect_sorted_tuples(roots_df.groupBy("root").count()) == [(own, 199_999)]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(5).sample(range(200), 200)
    star_edges = [(599, leaf) for leaf in range(500, 599)]
    cycle_edges = [(701, 700), (701, 702), (702, 700), (700, 701)]
    edges = [*zip(path_nodes, path_nodes[1:], strict=False), *star_edges, *cycle_edges]
    edges_df = spark.createDataFrame(
        pa.Table.from_pylist([{"a": a, "b": b} for a, b in edges])
    )

    roots = collect_sorted_tuples(find_connected_components(edges_df, "a", "b"))

    node_ranges = [(0, 200), (500, 600), (700, 703)]
    assert roots == [
        (node, root) for root, end in node_ranges for node in range(root + 1, end)
    ]


def test_bloom_table_has_no_false_negatives_and_few_false_positives(spark):
    bloom_table = BloomTable.build(spark.range(50_000), "id")

    positives_df = bloom_table.probe(spark.range(100_000), "id", "maybe").filter(
        "maybe"
    )

    positive_counts = dict(
        collect_sorted_tuples(
            positives_df.groupBy((col("id") < 50_000).alias("added")).count()
        )
    )
    assert positive_counts[True] == 50_000
    assert positive_counts[False] < 0.005 * 50_000
