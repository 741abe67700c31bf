"""Test setup, rebuilds and incremental refreshes of the stored warehouse."""

import pytest

from tallyhouse import schema
from tallyhouse.plans import builds
from tallyhouse.plans.order_changes import merge_latest_orders
from tallyhouse.plans.warehouse_queries import warehouse_sql
from tallyhouse.quality.labels import get_standardised_spec, unify_labels
from tallyhouse.schema import (
    DIM_USER,
    FACT_SALES,
    STAGE_ORDER_ITEMS,
    STAGE_ORDERS,
    STAGE_USERS,
)
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import Tables
from tallyhouse.sql_statements import load_statements
from tallyhouse.warehouse.monthly_sales import MonthlySales
from tallyhouse.warehouse.star import (
    FOREIGN_KEY_VIOLATIONS,
    PRIMARY_KEY_VIOLATIONS,
    KeyViolationError,
    Warehouse,
)
from tests.support.odd_tables import write_empty_tables
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)


def test_setup_creates_25_tables_and_is_idempotent(spark, odd_dir, tmp_path):
    summary_df = builds.create_warehouse_tables(spark, odd_dir, str(tmp_path))

    tables = {row[1]: row for row in collect_sorted_tuples(summary_df)}
    assert len(tables) == 25
    for spec in (*schema.KEYED_STAGING, schema.STAGE_SESSIONS):
        counts = len(spec.fields), len(read_rows(odd_dir, spec))
        assert tables[spec.name] == ("stage", spec.name, list(spec.key), *counts)
    archive_name = "stage_orders_duplicate_archive"
    archive_count = len(read_rows(odd_dir, schema.ORDER_ARCHIVE))
    assert tables[archive_name] == (
        "archive",
        archive_name,
        ["order_id", "dv_load_timestamp"],
        10,
        archive_count,
    )
    assert tables["stage_payments_duplicate_archive"][3:] == (7, 0)
    assert tables[FACT_SALES.name] == (
        "dwh",
        FACT_SALES.name,
        ["OrderID", "LineItemNumber"],
        8,
        0,
    )
    definition = Warehouse(spark, str(tmp_path)).store.definition(FACT_SALES)
    assert len(definition["foreign_keys"]) == 5
    assert definition["fields"][0] == {"name": "OrderID", "type": "string", "width": 32}

    files = set(tmp_path.rglob("*"))
    builds.create_missing_tables(Tables(spark, odd_dir), str(tmp_path))
    assert set(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(
    ("bad_row", "violation"),
    [({"user_name": "a"}, (["a"], "repeated", 2)), ({}, ([None], "null_key", 1))],
)
def test_primary_key_violation_preserves_previous_table(
    spark, tmp_path, bad_row, violation
):
    input_dir = str(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    append_rows(input_dir, STAGE_USERS, [{"user_name": "a", "customer_city": "straße"}])
    builds.build_dim_user(spark, input_dir, store_dir)
    append_rows(input_dir, STAGE_USERS, [bad_row])

    with pytest.raises(KeyViolationError):
        builds.build_dim_user(spark, input_dir, store_dir)

    warehouse = Warehouse(spark, store_dir)
    assert warehouse.store.note["status"] == "failed"
    assert collect_sorted_tuples(warehouse.read(DIM_USER), "UserID", "UserCity") == [
        ("a", "STRASSE")
    ]
    assert collect_sorted_tuples(warehouse.read(PRIMARY_KEY_VIOLATIONS)) == [
        (DIM_USER.name, *violation)
    ]


def test_text_exceeding_column_width_is_kept_and_counted(spark, tmp_path):
    append_rows(tmp_path, STAGE_USERS, [{"user_name": "a", "customer_city": "ß" * 40}])

    (check,) = Warehouse(spark, str(tmp_path)).rebuild(
        Tables(spark, tmp_path), [DIM_USER]
    )

    assert (check.row_count, check.over_wide_rows) == (1, 1)


def test_orphan_rows_fail_rebuild_and_can_block_publishing(spark, tmp_path):
    input_dir = write_empty_tables(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    append_rows(
        input_dir, STAGE_ORDERS, [{"order_id": "a", "order_date": "5/1/2024 9:00"}]
    )
    append_rows(input_dir, STAGE_ORDER_ITEMS, [{"order_id": "a", "order_item_id": 1}])
    builds.rebuild_warehouse(spark, input_dir, store_dir)
    assert Warehouse(spark, store_dir).store.note["status"] == "succeeded"
    append_rows(
        input_dir,
        STAGE_ORDER_ITEMS,
        [{"order_id": "a", "order_item_id": 2, "product_id": ""}],
    )

    with pytest.raises(KeyViolationError):
        builds.rebuild_warehouse(spark, input_dir, store_dir, publish_orphans=False)

    warehouse = Warehouse(spark, store_dir)
    assert warehouse.store.note["status"] == "failed"
    assert warehouse.read(FACT_SALES).count() == 1
    assert collect_sorted_tuples(warehouse.read(FOREIGN_KEY_VIOLATIONS)) == [
        ("fk_product", "a", 2, "")
    ]


def test_rebuild_is_published_atomically_and_queryable_with_sql(
    spark, odd_dir, tmp_path
):
    with stopped_at_commit(lambda _: True):
        builds.rebuild_warehouse(spark, odd_dir, str(tmp_path))
    assert not any(
        spec in Warehouse(spark, str(tmp_path)).store for spec in schema.STAR_TABLES
    )
    builds.rebuild_warehouse(spark, odd_dir, str(tmp_path))

    query = "SELECT s.* FROM dwh.Fact_SalesLineItem s JOIN dwh.Dim_Time t ON s.TimeKey = t.TimeKey"
    sales_df = warehouse_sql(spark, str(tmp_path), query)

    assert_same_rows(sales_df, run_sql(odd_dir, load_statements()["build_fact_sales"]))
    violations_df = spark.sql("SELECT * FROM dwh.Foreign_Key_Violations")
    assert_same_rows(
        violations_df, run_sql(odd_dir, load_statements()["check_foreign_keys"])
    )


def test_extend_calendar_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(builds.extend_calendar(spark, odd_dir, str(tmp_path)))
    second_run_df = builds.extend_calendar(spark, odd_dir, str(tmp_path))

    assert any(row["added"] for row in first_run_rows)
    assert_same_rows(second_run_df, [row | {"added": False} for row in first_run_rows])


def test_refresh_rewrites_only_month_partitions_with_late_rows(spark, tmp_path):
    orders = [
        ("a", "1/5/2024 9:00", "1"),
        ("b", "2/5/2024 9:00", "1"),
        ("c", "3/5/2024 9:00", "3"),
    ]
    items = [("a", 1, "1"), ("b", 1, "1"), ("b", 2, "2"), ("c", 1, "1")]
    for spec, second_column, rows in (
        (STAGE_ORDERS, "order_date", orders),
        (STAGE_ORDER_ITEMS, "order_item_id", items),
    ):
        columns = ("order_id", second_column, "dv_load_timestamp")
        append_rows(
            tmp_path, spec, [dict(zip(columns, row, strict=True)) for row in rows]
        )
    tables = Tables(spark, tmp_path)
    sales = MonthlySales(spark, str(tmp_path / "store"))
    sales.refresh(tables.items, tables.orders, before="2")
    initial_folders = set(sales.store.folders(FACT_SALES))
    assert collect_sorted_tuples(sales.read(), *FACT_SALES.key) == [("a", 1), ("b", 1)]

    for _ in range(2):
        sales.refresh(tables.items, tables.orders)

    assert sales.store.version == 2
    (unchanged_folder,) = initial_folders & set(sales.store.folders(FACT_SALES))
    assert unchanged_folder.endswith("year_month=202401")
    assert_same_rows(
        sales.read(), run_sql(tmp_path, load_statements()["build_fact_sales"])
    )


def test_late_rows_with_old_load_timestamps_are_merged(spark, tmp_path):
    def stage_row(spec, load_timestamp: str, **values) -> None:
        append_rows(tmp_path, spec, [values | {"dv_load_timestamp": load_timestamp}])

    def refresh() -> list[tuple]:
        months_df = builds.refresh_sales_incremental(
            spark, str(tmp_path), str(tmp_path / "out"), "6"
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                months_df, "order_month", "lines_before", "lines_after"
            )
        ]

    for order_id, month in (("a", 1), ("b", 2)):
        stage_row(
            STAGE_ORDERS, "5", order_id=order_id, order_date=f"{month}/5/2024 9:00"
        )
        stage_row(STAGE_ORDER_ITEMS, "7", order_id=order_id, order_item_id=1)
    stage_row(STAGE_ORDERS, "8", order_id="c", order_date="3/5/2024 9:00")
    assert refresh() == [(0, 1), (0, 1)]
    february_folder = MonthlySales(spark, str(tmp_path / "out")).store.folders(
        FACT_SALES
    )[1]
    stage_row(STAGE_ORDER_ITEMS, "7", order_id="a", order_item_id=2)
    stage_row(STAGE_ORDER_ITEMS, "3", order_id="a", order_item_id=3)
    stage_row(STAGE_ORDER_ITEMS, "3", order_id="c", order_item_id=1)

    assert refresh() == refresh() == [(1, 3), (0, 1), (0, 1)]
    sales = MonthlySales(spark, str(tmp_path / "out"))
    assert february_folder in sales.store.folders(FACT_SALES)
    assert_same_rows(
        sales.read(), run_sql(tmp_path, load_statements()["build_fact_sales"])
    )


def test_late_arriving_dimension_row_replaces_placeholder(spark, tmp_path):
    input_dir = write_empty_tables(tmp_path / "data")
    store_dir = str(tmp_path / "store")
    order = {"order_id": "a", "user_name": "", "order_date": "1/5/2024 9:00"}
    append_rows(input_dir, STAGE_ORDERS, [order])
    append_rows(
        input_dir,
        STAGE_ORDER_ITEMS,
        [{"order_id": "a", "order_item_id": 1, "product_id": "p"}],
    )
    members_sql = """
        SELECT UserID, UserCity FROM dwh.Dim_User
        UNION ALL SELECT ProductID, ProductCategory FROM dwh.Dim_Product
    """
    builds.add_placeholder_members(spark, input_dir, store_dir)
    assert collect_sorted_tuples(warehouse_sql(spark, store_dir, members_sql)) == [
        ("", None),
        ("p", "N/A"),
    ]
    append_rows(input_dir, STAGE_USERS, [{"user_name": "", "customer_city": "north"}])

    placeholders_df = builds.add_placeholder_members(spark, input_dir, store_dir)

    assert collect_sorted_tuples(placeholders_df, "member_id") == [("p",)]
    assert collect_sorted_tuples(warehouse_sql(spark, store_dir, members_sql)) == [
        ("", "NORTH"),
        ("p", "N/A"),
    ]


def test_label_standardisation_preserves_all_rows(spark, tmp_path):
    input_dir = write_empty_tables(tmp_path / "data")
    cities = ["Oak_Bay", "oak bay ", "oak bay ", "null"]
    users = [
        {"user_name": str(n), "customer_city": city}
        for n, city in enumerate([*cities, None])
    ]
    append_rows(input_dir, STAGE_USERS, users)

    unify_labels(spark, input_dir, str(tmp_path))

    standardised_df = TableStore(spark, str(tmp_path), "labels").read(
        get_standardised_spec(STAGE_USERS)
    )
    labels = [
        city
        for _, city in collect_sorted_tuples(
            standardised_df, "user_name", "customer_city"
        )
    ]
    assert labels == ["oak bay "] * 3 + [None] * 2


def test_merge_latest_orders_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(merge_latest_orders(spark, odd_dir, str(tmp_path)))

    assert {row["action"] for row in first_run_rows} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_same_rows(merge_latest_orders(spark, odd_dir, str(tmp_path)), first_run_rows)
