"""Use archived records to track changes to orders after their first version was staged."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, struct, when

from tallyhouse.functions.text import matching_column_names
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_window_columns
from tallyhouse.operators.selection import get_last_per_key
from tallyhouse.schema import STAGE_ORDERS, Field, TableSpec, make_fields, text
from tallyhouse.sources.scratch import materialize

_TRACKED_COLUMNS = [
    name for name in STAGE_ORDERS.data_columns if name not in STAGE_ORDERS.key
]
_LOAD_TIMESTAMP_COLUMN = "dv_load_timestamp"

CURRENT_ORDERS = replace(
    STAGE_ORDERS, name="current_orders", fields=(*STAGE_ORDERS.fields, text("action"))
)
ORDER_HISTORY = TableSpec(
    "order_history",
    (
        *STAGE_ORDERS.data_fields,
        Field("version_no", "int"),
        *make_fields("string", "valid_from", "valid_to"),
        Field("copies", "bigint"),
    ),
    key=("order_id", "version_no"),
)


def diff_archive_against_staging(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare each archived record with its staged order and list the changed columns.

    ``kind`` is ``duplicate`` if no columns differ, ``collision`` if any do, and ``unstaged`` if the
    order is missing from staging. Values are compared directly because stored hashes may be stale.
    """
    staged = col("staged")
    change_conditions = {
        name: staged.isNotNull() & ~staged[name].eqNullSafe(col(name))
        for name in _TRACKED_COLUMNS
    }
    diff_df = join_lookup(
        archive,
        orders.select("order_id", struct(*_TRACKED_COLUMNS).alias("staged")),
        "order_id",
    ).withColumn("changed_columns", matching_column_names(change_conditions))
    kind = (
        when(staged.isNull(), "unstaged")
        .when(size("changed_columns") > 0, "collision")
        .otherwise("duplicate")
    )
    return diff_df.select(
        "order_id",
        _LOAD_TIMESTAMP_COLUMN,
        kind.alias("kind"),
        "changed_columns",
        staged["order_status"].alias("staged_status"),
        col("order_status").alias("archived_status"),
    )


def build_current_orders(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Upsert the latest archived record for each order into the staged orders.

    ``action`` is ``inserted`` if the order exists only in the archive, ``updated`` if the archived
    record is both newer and different, and ``unchanged`` otherwise.
    """
    order_struct = struct(*STAGE_ORDERS.columns)
    latest_records = get_last_per_key(archive, ["order_id"], [_LOAD_TIMESTAMP_COLUMN])
    joined_df = orders.select("order_id", order_struct.alias("staged")).join(
        latest_records.select("order_id", order_struct.alias("latest")),
        "order_id",
        "full",
    )
    staged, latest = col("staged"), col("latest")
    staged_values, latest_values = (
        array(*(record[name] for name in _TRACKED_COLUMNS))
        for record in (staged, latest)
    )
    action = (
        when(staged.isNull(), "inserted")
        .when(
            (latest[_LOAD_TIMESTAMP_COLUMN] > staged[_LOAD_TIMESTAMP_COLUMN])
            & (staged_values != latest_values),
            "updated",
        )
        .otherwise("unchanged")
    )
    current = when(col("action") == "unchanged", staged).otherwise(latest)
    merged_df = joined_df.withColumn("action", action).select(
        current.alias("current"), "action"
    )
    return merged_df.select("current.*", "action")


def build_order_history(orders: DataFrame, archive: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order history, collapsing consecutive duplicates into one version.

    Each version is valid from its first load timestamp until that of the next version. Reverting
    to earlier values starts a new version. Records of a heavily re-sent order are distributed
    across tasks like any other rows, so hot keys do not cause skew.
    """
    order_records = union_all(
        [orders.withColumn("source", lit(0)), archive.withColumn("source", lit(1))]
    ).select("order_id", *_TRACKED_COLUMNS, _LOAD_TIMESTAMP_COLUMN, "source")
    tracked_values = array(*_TRACKED_COLUMNS)
    sequenced_records = with_window_columns(
        order_records,
        order=[_LOAD_TIMESTAMP_COLUMN, "source"],
        group=["order_id"],
        running={"copy_no": lit(1)},
        previous={"content_before": tracked_values},
        following={"next_stamp": col(_LOAD_TIMESTAMP_COLUMN)},
    ).withColumn("opens", ~tracked_values.eqNullSafe(col("content_before")))

    # Derive each version's record count from the next version's first row or the order's last row.
    is_version_start = col("opens")
    is_last = col("next_stamp").isNull()
    boundaries = sequenced_records.filter(is_version_start | is_last).drop(
        "source", "content_before", "next_stamp"
    )
    version_ranges = with_window_columns(
        materialize(boundaries),
        order=["copy_no"],
        group=["order_id"],
        running={"version_no": is_version_start.cast("int")},
        following={
            "valid_to": when(is_version_start, col(_LOAD_TIMESTAMP_COLUMN)),
            "last_copy_no": col("copy_no") - is_version_start.cast("int"),
        },
    )
    return version_ranges.filter(is_version_start).select(
        *STAGE_ORDERS.data_columns,
        col("version_no").cast("int"),
        col(_LOAD_TIMESTAMP_COLUMN).alias("valid_from"),
        "valid_to",
        (coalesce("last_copy_no", "copy_no") - col("copy_no") + 1).alias("copies"),
    )
