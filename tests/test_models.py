"""Test the models, evaluating predictions on held-out data."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse import schema
from tallyhouse.jobs import JOBS
from tallyhouse.models import delivery_time, purchase_intent, recommendations
from tallyhouse.models.browsing import BROWSING_MEASURES
from tallyhouse.models.linear import ModelStore
from tallyhouse.models.segments import (
    Segments,
    log_transform_measures,
    session_segments,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.sql_statements import with_shared_definitions
from tallyhouse.warehouse.views import get_dated_orders
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)


def test_purchase_intent_meets_auc_threshold_on_test_set(spark, sample_dir, tmp_path):
    rows = collect_rows(
        purchase_intent.purchase_intent_model(spark, sample_dir, str(tmp_path))
    )

    assert all(
        (row["split"] == "test") == (row["event_id"][0] in "0123") for row in rows
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    negative_scores, positive_scores = (
        [row["probability"] for row in test_rows if row["label"] == label]
        for label in (0, 1)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc >= 0.75
    metrics = ModelStore(spark, str(tmp_path), purchase_intent.MODEL_NAME).quality
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    saved_model = purchase_intent.load(spark, str(tmp_path))
    rescored_df = purchase_intent.score(
        saved_model, Tables(spark, sample_dir).sessions.drop("revenue")
    )
    expected = sorted((row["event_id"], row["probability"]) for row in rows)
    assert collect_sorted_tuples(rescored_df, "event_id", "probability") == expected


def test_held_out_labels_do_not_leak_into_edge_case_scores(spark, odd_dir, tmp_path):
    sessions = read_rows(odd_dir, schema.STAGE_SESSIONS)
    relabelled = [
        row | {"revenue": "TRUE"} if row["event_id"] < "4" else row for row in sessions
    ]
    scores = []
    for name, rows in (("original", sessions), ("relabelled", relabelled)):
        append_rows(tmp_path / name, schema.STAGE_SESSIONS, rows)
        result_df = purchase_intent.purchase_intent_model(spark, str(tmp_path / name))
        scores.append(dict(collect_sorted_tuples(result_df, "event_id", "probability")))

    assert len(scores[0]) == len(sessions)
    assert all(0 <= probability <= 1 for probability in scores[0].values())
    assert scores[0] == pytest.approx(scores[1])


def predict_deliveries(
    spark, sample_dir: str, output_dir, year_overrides: dict[str, str]
):
    """Run the model after corrupting the delivery year of a sample of orders.

    `year_overrides` maps an order date regex to the incorrect delivery year to inject.
    """
    orders = read_rows(sample_dir, schema.STAGE_ORDERS)
    for order in orders[::40]:
        for date_pattern, wrong_year in year_overrides.items():
            if re.match(date_pattern, order["order_date"] or ""):
                order["delivered_date"] = f"1/1/{wrong_year} 0:00"
    append_rows(output_dir, schema.STAGE_ORDERS, orders)
    for spec in (schema.STAGE_ORDER_ITEMS, schema.STAGE_USERS, schema.STAGE_SELLERS):
        append_rows(output_dir, spec, read_rows(sample_dir, spec))
    return delivery_time.delivery_time_model(
        spark, str(output_dir), str(output_dir)
    ).toPandas()


@pytest.mark.parametrize("mistype", [{}, {".*/2022 ": "2032", ".*/2023 ": "9999"}])
def test_delivery_model_beats_mean_baseline_on_test_set(
    spark, sample_dir, tmp_path, mistype
):
    predictions_pdf = predict_deliveries(spark, sample_dir, tmp_path, mistype)

    train = predictions_pdf[predictions_pdf.split == "train"]
    test = predictions_pdf[predictions_pdf.split == "test"]
    baseline_mean = train.actual_days[train.actual_days < 1000].mean()
    rmse = math.sqrt(((test.predicted_days - test.actual_days) ** 2).mean())
    assert rmse <= 0.92 * math.sqrt(((baseline_mean - test.actual_days) ** 2).mean())
    metrics = ModelStore(spark, str(tmp_path), delivery_time.MODEL_NAME).quality
    assert metrics == {"test_rows": len(test), "rmse_days": pytest.approx(rmse)}


def test_future_outcomes_do_not_leak_into_delivery_predictions(
    spark, sample_dir, tmp_path
):
    delivery_time.delivery_time_model(spark, sample_dir, str(tmp_path / "saved"))
    tables = Tables(spark, sample_dir)
    model = delivery_time.load(spark, str(tmp_path / "saved"))
    input_dfs = (
        get_dated_orders(tables.orders),
        tables.items,
        tables.users,
        tables.sellers,
    )
    scored_df = delivery_time.score(
        model, delivery_time.with_point_in_time_features(*input_dfs)
    )
    expected = dict(collect_sorted_tuples(scored_df, "order_id", "predicted_days"))

    perturbed_pdf = predict_deliveries(
        spark, sample_dir, tmp_path, {r"1\d/.*/2024 ": "2031"}
    )

    assert list(perturbed_pdf.predicted_days) == pytest.approx(
        [expected[order_id] for order_id in perturbed_pdf.order_id]
    )


def test_every_edge_case_delivery_gets_a_prediction(spark, odd_dir):
    deliveries_sql = """
        SELECT order_id, if(ordered_at < DATE '2024-07-01', 'train', 'test') AS split,
            date_diff('minute', ordered_at, delivered_at) / 1440 AS actual_days
        FROM delivered_orders
    """

    rows = collect_rows(delivery_time.delivery_time_model(spark, odd_dir))

    assert all(0 <= row.pop("predicted_days") < math.inf for row in rows)
    assert_same_rows(rows, run_sql(odd_dir, with_shared_definitions(deliveries_sql)))


def test_segments_have_low_variance_and_saved_model_reproduces_them(
    spark, sample_dir, tmp_path
):
    result_df = session_segments(spark, sample_dir, str(tmp_path))

    measures = {
        row["event_id"]: values
        for row in read_rows(sample_dir, schema.STAGE_SESSIONS)
        if None not in (values := [row[name] for name in BROWSING_MEASURES])
        and min(values) >= 0
    }
    event_ids, segments, sizes = map(
        np.array, zip(*collect_sorted_tuples(result_df), strict=True)
    )
    assert list(event_ids) == sorted(measures)
    assert (np.bincount(segments)[segments] == sizes).all()
    points = np.log1p([measures[event_id] for event_id in event_ids])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()
    features_df = log_transform_measures(Tables(spark, sample_dir).sessions)
    reassigned_df = Segments.load(spark, str(tmp_path)).assign(features_df)
    assert collect_sorted_tuples(reassigned_df) == collect_sorted_tuples(
        result_df, "event_id", "segment"
    )


def test_segmentation_groups_identical_sessions_and_excludes_invalid_ones(
    spark, tmp_path
):
    base_session = dict.fromkeys(BROWSING_MEASURES, 1)
    overrides = [
        {},
        {},
        *(
            {"exit_rates": invalid_rate}
            for invalid_rate in (None, -1, math.nan, math.inf)
        ),
    ]
    sessions = [
        base_session | override | {"event_id": str(i)}
        for i, override in enumerate(overrides)
    ]
    append_rows(tmp_path, schema.STAGE_SESSIONS, sessions)

    assert collect_sorted_tuples(session_segments(spark, str(tmp_path))) == [
        ("0", 0, 2),
        ("1", 0, 2),
    ]


class PurchaseHistory:
    """Purchases per user before and after the train/test cutoff, plus pre-cutoff order baskets."""

    def __init__(self, data_dir: str):
        lines_sql = """
            SELECT user_name, order_id, product_id, ordered_at < DATE '2024-07-01' AS is_earlier
            FROM sales_lines WHERE user_name <> '' AND product_id <> ''
        """
        self.owned = defaultdict(set)
        self.later = defaultdict(set)
        self.baskets = defaultdict(set)
        for line in run_sql(data_dir, with_shared_definitions(lines_sql)):
            user, order, product, is_before_cutoff = line.values()
            (self.owned if is_before_cutoff else self.later)[user].add(product)
            if is_before_cutoff:
                self.baskets[order].add(product)
        self.buyers = Counter(
            product for products in self.owned.values() for product in products
        )


def compute_reference_recommendations(
    purchases_by_user: dict[str, set], baskets: list[set]
) -> list[tuple]:
    """Compute each buyer's top five recommendations from all product pairs in every basket."""
    buyer_counts = Counter(
        product for products in purchases_by_user.values() for product in products
    )
    cooccurrences = defaultdict(Counter)
    for basket in baskets:
        for product in basket:
            cooccurrences[product].update(basket)
    expected = []
    for user, products in sorted(purchases_by_user.items()):
        scores = {
            product: count / len(purchases_by_user)
            for product, count in buyer_counts.items()
        }
        for antecedent in products:
            for product, count in cooccurrences[antecedent].items():
                confidence = count / (
                    cooccurrences[antecedent][antecedent] + recommendations.SHRINKAGE
                )
                scores[product] = max(scores[product], confidence if count > 1 else 0)
        ranked = sorted(
            (-score, product_id)
            for product_id, score in scores.items()
            if product_id not in products
        )
        expected += [
            (user, rank, product_id)
            for rank, (_, product_id) in enumerate(ranked[:5], start=1)
        ]
    return expected


def run_and_check_recommendations(spark, orders: list[tuple[str, set]]) -> list[tuple]:
    """Return recommendations for the orders, asserting that they match the reference.

    Filler buyers are added to keep popularity scores low.
    """
    orders = orders + [(f"passer{i}", {f"common{i % 100}"}) for i in range(200)]
    rows = [
        (str(i), user, product_id)
        for i, (user, basket) in enumerate(orders)
        for product_id in basket
    ]
    lines_df = spark.createDataFrame(
        rows, "order_id string, user_name string, product_id string"
    )
    purchases_df = lines_df.select("user_name", "product_id").distinct()
    actual = collect_sorted_tuples(
        recommendations.recommend_products(
            purchases_df, recommendations.mine_association_rules(lines_df, purchases_df)
        )
    )

    purchases_by_user = defaultdict(set)
    for user, basket in orders:
        purchases_by_user[user] |= basket
    assert actual == compute_reference_recommendations(
        purchases_by_user, [basket for _, basket in orders]
    )
    return actual


def test_recommendations_match_brute_force_reference(spark, odd_dir, monkeypatch):
    # Shrink the top-N popularity list so it covers some buyers while others need items beyond it.
    monkeypatch.setattr(recommendations, "POPULAR_HEAD", 10)
    history = PurchaseHistory(odd_dir)
    expected = compute_reference_recommendations(
        history.owned, list(history.baskets.values())
    )

    assert (
        collect_sorted_tuples(recommendations.product_recommendations(spark, odd_dir))
        == expected
    )


def test_recommends_niche_products_cooccurring_in_large_orders(spark):
    staples = {f"staple{i}" for i in range(10)}
    orders = [("shop", staples | {"needle", "thread"})] * 2 + [("shop", staples)] * 3
    orders += [("shop", {"needle", "thread"}), ("tailor", {"needle"})]

    assert ("tailor", 1, "thread") in run_and_check_recommendations(spark, orders)


def test_recommends_next_best_product_when_top_candidates_are_purchased(spark):
    lenses = [f"lens{i}" for i in range(30)]
    orders = [
        ("shop", {"camera", product_id}) for product_id in lenses * 3 + ["strap"] * 2
    ]
    orders += [("collector", {product_id}) for product_id in ["camera", *lenses]]

    assert ("collector", 1, "strap") in run_and_check_recommendations(spark, orders)


@pytest.mark.parametrize("ordinary_size", [1, 6])
def test_bulk_order_optimization_preserves_recommendations(
    spark, monkeypatch, ordinary_size
):
    monkeypatch.setattr(recommendations, "ORDINARY_SIZE", ordinary_size)
    rng = random.Random(0)
    product_ids = [f"product{i}" for i in range(80)]
    baskets = [product_ids[:50], product_ids[:60], product_ids[20:70], product_ids[::2]]
    baskets += [rng.sample(product_ids, rng.randint(1, 6)) for _ in range(90)]

    run_and_check_recommendations(
        spark, [(f"buyer{rng.randrange(60)}", set(basket)) for basket in baskets]
    )


def test_avoids_pair_explosion_when_bulk_and_small_orders_share_products(spark):
    bulk_orders_df = spark.range(100_000).selectExpr("id % 2", "'giant'", "id div 2")
    two_item_orders_df = spark.range(50_000).selectExpr(
        "2 + id div 2", "string(id div 2)", "id"
    )
    single_item_order_df = spark.range(1).selectExpr("-1", "'single'", "776")
    lines_df = (
        bulk_orders_df.union(two_item_orders_df)
        .union(single_item_order_df)
        .toDF("order_id", "user_name", "product_id")
    )
    lines_df = lines_df.withColumn("product_id", lines_df.product_id.cast("string"))
    purchases_df = lines_df.select("user_name", "product_id").distinct()

    recommendations_df = recommendations.recommend_products(
        purchases_df, recommendations.mine_association_rules(lines_df, purchases_df)
    )

    actual = collect_sorted_tuples(
        recommendations_df.where("user_name = 'single'"), "place", "product_id"
    )
    assert actual == [(1, "777"), (2, "0"), (3, "1"), (4, "10"), (5, "100")]


def test_buyer_with_two_bulk_orders_gets_recommendations(spark):
    bulk_orders_df = spark.range(400_000).selectExpr("id % 2", "'giant'", "id div 2")
    other_orders_df = spark.range(20).selectExpr("id + 2", "'other'", "-1 - id")
    lines_df = bulk_orders_df.union(other_orders_df).toDF(
        "order_id", "user_name", "product_id"
    )
    lines_df = lines_df.withColumn("product_id", lines_df.product_id.cast("string"))
    purchases_df = lines_df.select("user_name", "product_id").distinct()

    recommendations_df = recommendations.recommend_products(
        purchases_df, recommendations.mine_association_rules(lines_df, purchases_df)
    )

    actual = collect_sorted_tuples(
        recommendations_df.where("user_name = 'giant'"), "product_id"
    )
    assert actual == [("-1",), ("-10",), ("-11",), ("-12",), ("-13",)]


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    history = PurchaseHistory(data_dir)
    ranked = sorted(
        history.buyers, key=lambda product: (-history.buyers[product], product)
    )
    popularity_hits = 0
    for user, purchased in history.owned.items():
        popular = [
            product
            for product in ranked[: len(purchased) + 5]
            if product not in purchased
        ]
        popularity_hits += bool(history.later[user].intersection(popular[:5]))

    recommended = collect_sorted_tuples(
        recommendations.product_recommendations(spark, data_dir, str(tmp_path))
    )

    assert Counter(user for user, _, _ in recommended) == dict.fromkeys(
        history.owned, 5
    )
    hits = len(
        {user for user, _, product in recommended if product in history.later[user]}
    )
    assert hits > popularity_hits
    metrics = TableStore(spark, str(tmp_path), recommendations.SUGGESTIONS.name).note
    assert metrics == {"hits": hits, "popularity_hits": popularity_hits}


@pytest.mark.parametrize(
    "name",
    [
        "purchase_intent_model",
        "delivery_time_model",
        "session_segments",
        "product_recommendations",
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert collect_rows(JOBS[name](spark, empty_dir)) == []
