"""Sales fact partitioned by order month, so late-arriving rows rewrite only affected partitions."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tallyhouse.operators.frames import union_all, with_non_null_column
from tallyhouse.operators.joins import find_new_rows, join_lookup
from tallyhouse.operators.narrowing import prefilter_by_key
from tallyhouse.schema import FACT_SALES, Field, TableSpec, text
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.store import TableStore
from tallyhouse.warehouse.facts import to_sales_rows, order_time_key

_LOAD_TIMESTAMP_COLUMN = "dv_load_timestamp"

# The sales fact plus staged_at, the later of the item's and the order's load timestamps.
TIMESTAMPED_SALES = replace(FACT_SALES, fields=(*FACT_SALES.fields, text("staged_at")))
MERGED_LOADS = TableSpec(
    "merged_loads",
    (text("table"), text(_LOAD_TIMESTAMP_COLUMN), Field("rows", "bigint")),
    key=("table", _LOAD_TIMESTAMP_COLUMN),
)


def year_month() -> Column:
    """Return a sales row's month as a YYYYMM integer."""
    return (col("TimeKey") / 100).cast("int")


class MonthlySales:
    """The incrementally refreshed sales fact stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, "monthly_sales")

    def read(self, spec: TableSpec = FACT_SALES) -> DataFrame:
        return self.store.read(spec)

    def refresh(
        self, items: DataFrame, orders: DataFrame, before: str | None = None
    ) -> None:
        """Merge new rows into the fact, optionally only those loaded earlier than ``before``.

        Each commit records the merged row count per load timestamp. Staging is append-only, so a
        changed count identifies a load with new rows, even if loads arrive out of order.
        """
        is_before_cutoff = (
            lit(True) if before is None else col(_LOAD_TIMESTAMP_COLUMN) < before
        )
        staging = {
            "items": items.filter(is_before_cutoff),
            "orders": orders.filter(is_before_cutoff),
        }
        staged_df = union_all(
            df.withColumn("table", lit(name)) for name, df in staging.items()
        )
        merged_loads = self.read(MERGED_LOADS)
        load_counts = staged_df.groupBy("table", _LOAD_TIMESTAMP_COLUMN).agg(
            count("*").alias("rows")
        )
        load_count_folders = [
            self.store.write(
                MERGED_LOADS, load_counts.union(merged_loads.filter(~is_before_cutoff))
            )
        ]
        changed_loads = self.store.read(MERGED_LOADS, load_count_folders).subtract(
            merged_loads
        )
        min_timestamps = dict(
            changed_loads.groupBy("table").agg(F.min(_LOAD_TIMESTAMP_COLUMN)).collect()
        )
        if not min_timestamps:
            return

        def read_changed_loads(name: str) -> DataFrame:
            # The range predicate is pushed down, so the scan can skip files from earlier loads.
            recent_df = staging[name].filter(
                col(_LOAD_TIMESTAMP_COLUMN) >= min_timestamps.get(name)
            )
            return recent_df.join(
                changed_loads.filter(col("table") == name),
                _LOAD_TIMESTAMP_COLUMN,
                "left_semi",
            )

        if self._months():
            # A late-arriving row may join to a row from any load, including one already merged.
            new_sales = _build_incremental_sales(
                items, orders, *map(read_changed_loads, staging)
            )
            partitions = self._months() | self._merge(new_sales)
        else:
            partitions = self._write(_build_timestamped_sales(*staging.values()))
        self.store.commit(
            replace={
                TIMESTAMPED_SALES: list(partitions.values()),
                MERGED_LOADS: load_count_folders,
            }
        )

    def _months(self) -> dict[str, str]:
        return {
            folder.rpartition("=")[2]: folder
            for folder in self.store.folders(FACT_SALES)
        }

    def _stored_beside(self, sales: DataFrame) -> DataFrame:
        """Read the stored partitions for the months present in ``sales``."""
        months = {
            str(month) for (month,) in sales.select(year_month()).distinct().collect()
        }
        folders = [
            folder for month, folder in self._months().items() if month in months
        ]
        return self.store.read(TIMESTAMPED_SALES, folders)

    def _merge(self, new_sales: DataFrame) -> dict[str, str]:
        with Scratch(self.store.spark) as scratch:
            new_sales = scratch.materialize(new_sales)
            existing_sales = prefilter_by_key(
                self._stored_beside(new_sales), new_sales, FACT_SALES.key
            )
            new_sales = scratch.materialize(
                find_new_rows(new_sales, existing_sales, FACT_SALES.key)
            )
            return self._write(self._stored_beside(new_sales).unionByName(new_sales))

    def _write(self, sales: DataFrame) -> dict[str, str]:
        # Rebalance to avoid small files in each partition while still splitting oversized months.
        rebalanced_sales = sales.withColumn("year_month", year_month()).hint(
            "rebalance", "year_month"
        )
        return self.store.write_split(TIMESTAMPED_SALES, rebalanced_sales, "year_month")


def _build_incremental_sales(
    items: DataFrame, orders: DataFrame, new_items: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Build sales rows for new items or orders, using their keys to prefilter the other table."""
    new_item_sales = _build_timestamped_sales(
        new_items, prefilter_by_key(orders, new_items, ["order_id"])
    )
    new_order_sales = _build_timestamped_sales(
        prefilter_by_key(items, new_orders, ["order_id"]), new_orders
    )
    return new_item_sales.union(new_order_sales).distinct()


def _build_timestamped_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    headers = with_non_null_column(orders, "time_key", order_time_key())
    headers = headers.select(
        "order_id",
        "user_name",
        "time_key",
        col(_LOAD_TIMESTAMP_COLUMN).alias("ordered"),
    )
    line_items = join_lookup(items, headers, "order_id", "inner")
    return to_sales_rows(
        line_items,
        TIMESTAMPED_SALES,
        staged_at=greatest(_LOAD_TIMESTAMP_COLUMN, "ordered"),
    )
