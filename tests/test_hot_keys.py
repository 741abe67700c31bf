"""Test jobs under data skew: one order, buyer, product and seller each have a third of the rows."""

import pytest

from tallyhouse import schema
from tallyhouse.jobs import JOBS
from tallyhouse.sql_statements import load_statements
from tests.support.tables import append_rows, assert_same_rows, read_rows, run_sql


@pytest.fixture(scope="module")
def hot_dir(sample_dir, tmp_path_factory) -> str:
    def get_hot_key_overrides(spec: schema.TableSpec, row_index: int) -> dict:
        """Return the column overrides applied to every third row, keeping table keys unique."""
        if spec == schema.ORDER_ARCHIVE:
            overrides = dict.fromkeys(
                spec.data_columns, "same" if row_index % 30 < 20 else None
            )
            return overrides | {
                "order_id": "hot",
                "dv_load_timestamp": f"2023-{row_index:06d}",
            }
        hot_keys = dict.fromkeys(["order_id", "user_name", "seller_id"], "hot")
        if len(spec.key) == 2:
            return hot_keys | {spec.key[1]: row_index}
        return {
            name: value
            for name, value in hot_keys.items()
            if row_index == 0 or name not in spec.key
        }

    output_dir = tmp_path_factory.mktemp("hot")
    for spec in (*schema.KEYED_STAGING, schema.ORDER_ARCHIVE):
        rows = read_rows(sample_dir, spec)
        for row_index in range(0, len(rows), 3):
            rows[row_index] |= get_hot_key_overrides(spec, row_index)
        if spec == schema.STAGE_ORDER_ITEMS:
            rows[1::3] = [
                row | {"product_id": rows[0]["product_id"]} for row in rows[1::3]
            ]
        append_rows(output_dir, spec, rows)
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_fact_payment",
        "buyer_value_segments",
        "check_foreign_keys",
        "order_version_history",
        "products_bought_together",
        "purchase_frequency_by_state",
        "seller_scorecard",
        "slice_sales",
    ],
)
def test_jobs_match_reference_sql_on_skewed_data(spark, hot_dir, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert_same_rows(
        JOBS[name](spark, hot_dir), run_sql(hot_dir, load_statements()[name])
    )
