"""Test report behaviour that row comparisons miss: sort order, options, error bounds and scans."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.jobs import JOBS
from tallyhouse.quality.screening import approx_staged_screen
from tallyhouse.reports import estimates
from tallyhouse.reports.slicing import slice_sales
from tallyhouse.schema import STAGE_ORDER_ITEMS, STAGE_ORDERS
from tallyhouse.sources.inbox import CSV, Inbox
from tallyhouse.sources.tables import Tables
from tallyhouse.sql_statements import with_shared_definitions
from tests.support.plain_loader import compute_md5, iter_pending_loads
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("name", "sort_key"),
    [
        ("peak_season", lambda row: -row.TotalOrders),
        ("peak_month", lambda row: -row.TotalOrders),
        ("payment_mix", lambda row: -row.NumberOfPayments),
        ("orders_in_calendar_order", lambda row: (row.axis, row.sort_order)),
    ],
)
def test_report_rows_are_sorted(spark, sample_dir, name, sort_key):
    rows = JOBS[name](spark, sample_dir).collect()

    assert rows == sorted(rows, key=sort_key)


def test_peak_season_reads_and_parses_one_column_once(spark, sample_dir):
    plan = get_physical_plan(JOBS["peak_season"](spark, sample_dir))

    assert "ReadSchema: struct<order_date:string>" in plan
    assert plan.count("regexp_replace") == 1


def test_load_id_filter_is_pushed_down_to_lines_scan(spark, sample_dir):
    inbox = Inbox.from_tables(Tables(spark, sample_dir), [CSV]).of_loads([7, 8])

    assert "PushedFilters: [In(load_id, [7,8])" in get_physical_plan(inbox.lines)


@pytest.mark.parametrize(
    "by", [["seller_state", "order_year", "category"], ["order_year"], ["category"]]
)
def test_slice_sales_supports_custom_dimensions(spark, odd_dir, by):
    columns = ", ".join(by)
    expected_sql = f"""
        SELECT grouping({columns}) AS rolled_up, {columns}, count(*) AS line_count,
            count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0) AS revenue,
            coalesce(sum(shipping_cost), 0) AS shipping
        FROM (
            SELECT category_lines.*, year(ordered_at) AS order_year,
                upper(seller_state) AS seller_state
            FROM category_lines LEFT JOIN stage_sellers USING (seller_id)
        )
        WHERE season IN ('Fall', 'Winter') AND category IN ('toys', 'N/A')
        GROUP BY CUBE ({columns})
    """

    sliced_df = slice_sales(
        spark, odd_dir, by, {"season": ["Fall", "Winter"], "category": ["toys", "N/A"]}
    )

    assert_same_rows(sliced_df, run_sql(odd_dir, with_shared_definitions(expected_sql)))


def test_slice_sales_filter_can_match_null_state(spark, odd_dir):
    sliced_df = slice_sales(
        spark, odd_dir, ["user_state"], {"user_state": [None, "SUL"]}
    )

    assert collect_sorted_tuples(sliced_df, "rolled_up", "user_state") == [
        (0, None),
        (0, "SUL"),
        (1, None),
    ]


def test_slice_sales_rejects_unknown_dimension(spark, odd_dir):
    with pytest.raises(ValueError, match="payment_type"):
        slice_sales(spark, odd_dir, ["payment_type"])


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT grouping(category, y), category, y, count(*), count(DISTINCT user_name)
        FROM (SELECT *, year(ordered_at) AS y FROM category_lines WHERE user_name <> '')
        GROUP BY CUBE (category, y)
    """
    exact_rows = (
        row.values() for row in run_sql(data_dir, with_shared_definitions(exact_sql))
    )
    exact_counts = {tuple(group): buyers for *group, buyers in exact_rows}

    estimated_rows = collect_sorted_tuples(
        estimates.approx_distinct_buyers(spark, data_dir)
    )

    estimated_counts = {tuple(group): buyers for *group, buyers in estimated_rows}
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_delivery_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = """
        SELECT user_state, list_sort(list(date_diff('minute', ordered_at, delivered_at))) AS minutes
        FROM delivered_orders LEFT JOIN user_states USING (user_name)
        GROUP BY user_state
    """
    minutes_by_state = dict(
        row.values() for row in run_sql(data_dir, with_shared_definitions(exact_sql))
    )

    rows = collect_rows(estimates.approx_delivery_quantiles(spark, data_dir))

    assert len(rows) == len(minutes_by_state)
    for row in rows:
        minutes = minutes_by_state[row["user_state"]]
        assert row["deliveries"] == len(minutes)
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in minutes
            assert (
                bisect_left(minutes, row[name]) <= (quantile + 0.005) * len(minutes) + 1
            )
            assert (
                bisect_right(minutes, row[name])
                >= (quantile - 0.005) * len(minutes) - 1
            )


def check_heavy_hitters(result_df, items: list[dict]) -> None:
    exact_counts = Counter(
        (kind, row[f"{kind}_id"]) for row in items for kind in ("seller", "product")
    )
    estimated_counts = {
        (kind, entity_id): count
        for kind, entity_id, count, _ in collect_sorted_tuples(result_df)
    }
    assert collect_sorted_tuples(result_df.select("total_lines").distinct()) == [
        (len(items),)
    ]
    for (kind, entity_id), count in exact_counts.items():
        if (kind, entity_id) in estimated_counts:
            assert entity_id is not None and count >= 0.004 * len(items)
            assert abs(estimated_counts[kind, entity_id] - count) <= 0.001 * len(items)
        else:
            assert entity_id is None or count < 0.005 * len(items)


def test_heavy_hitters_of_staged_items(spark, data_dir):
    result_df = estimates.approx_heavy_hitters(spark, data_dir)

    check_heavy_hitters(result_df, read_rows(data_dir, STAGE_ORDER_ITEMS))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    seller_id = when(row_id % 200 == 0, "heavy").when(row_id % 260 == 1, "light")
    items_df = spark.range(200_000, numPartitions=4).select(
        coalesce(seller_id, row_id.cast("string")).alias("seller_id"),
        when(row_id % 3 == 0, "").alias("product_id"),
    )

    check_heavy_hitters(estimates.find_heavy_hitters(items_df), collect_rows(items_df))


def test_staged_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    staged_hashes = {row["md5_hash"] for row in read_rows(data_dir, STAGE_ORDERS)}
    expected = {
        record["position"]["line_id"]: compute_md5(
            [
                (cell := record["cells"].get(field.name)) and cell[: field.width]
                for field in STAGE_ORDERS.data_fields
            ]
        )
        for load, records in iter_pending_loads(data_dir)
        for record in records
        if (load["feed"], load["channel"]) == ("orders", "csv")
    }

    screened_rows = collect_sorted_tuples(approx_staged_screen(spark, data_dir))

    assert [row[:2] for row in screened_rows] == sorted(expected.items())
    positive_hashes = {
        md5_hash for _, md5_hash, maybe_staged in screened_rows if maybe_staged
    }
    assert positive_hashes >= staged_hashes & set(expected.values()) != set()
    assert (
        len(positive_hashes - staged_hashes)
        <= 0.02 * len(set(expected.values()) - staged_hashes) + 5
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("approx_")])
def test_approx_jobs_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert collect_rows(JOBS[name](spark, empty_dir)) == []
