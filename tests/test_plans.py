"""Test the physical plans of job outputs, simulating tables too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.jobs import JOBS
from tests.support.tables import UNSCALABLE_OPERATORS, get_physical_plan


@pytest.fixture
def written(configure, monkeypatch) -> list[str]:
    """Disable auto-broadcast and capture the plan of every DataFrame written as Parquet."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("name", "table"), [("users", "stage_users"), ("orders", "stage_orders")]
)
def test_load_scans_staging_once_for_keys_and_hashes_only(
    spark, sample_dir, written, name, table
):
    JOBS[f"load_{name}_csv"](spark, sample_dir)

    plans = "\n".join(written)
    (columns,) = re.findall(rf"FileScan parquet \[(.*?)\].*/{table}\.parquet", plans)
    assert len(columns.split(",")) == 2
    assert not [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "SinglePartition")
        if operator in plans
    ]


def test_rebuild_queries_orphans_only_for_violated_foreign_keys(
    spark, sample_dir, written
):
    JOBS["rebuild_warehouse"](spark, sample_dir)

    plans = "\n".join(written)
    assert set(re.findall(r"fk_\w+", written[-1])) == {
        "fk_product",
        "fk_seller",
        "fk_user",
    }
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]
    # Only payment numbering shuffles to a single partition, with one total per range partition.
    assert plans.count("SinglePartition") == 1


@pytest.mark.parametrize("name", ["build_dim_user", "build_dim_seller"])
def test_deduplication_and_primary_key_check_share_one_shuffle(
    spark, sample_dir, written, monkeypatch, name
):
    monkeypatch.delattr("tallyhouse.warehouse.star.key_counts")

    JOBS[name](spark, sample_dir)

    (plan,) = written
    (shuffle_key,) = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert re.fullmatch(r"(User|Seller)ID#\d+", shuffle_key)


@pytest.mark.usefixtures("written")
def test_slice_sales_shuffles_each_table_by_order_id_once(spark, sample_dir):
    plan = get_physical_plan(JOBS["slice_sales"](spark, sample_dir))

    order_shuffles = re.findall(
        r"Exchange hashpartitioning\(([^)]*order_id[^)]*), \d+\)", plan
    )
    shuffle_keys = sorted(re.sub(r"#\d+", "", columns) for columns in order_shuffles)
    assert shuffle_keys == ["order_id"] * 3 + ["order_id, category"]
