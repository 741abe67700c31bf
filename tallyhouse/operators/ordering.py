"""Row numbers, running totals and lag/lead values over groups of any size.

A window sorts each group in one task, which fails for a whole table or a hot key. This module
range-partitions rows into slices of roughly equal size and runs windows within each slice. For the
few groups that span a slice boundary, a summary carries totals and boundary values between slices.
If no group is skewed, regular windows are used instead.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tallyhouse.operators.frames import with_non_null_column

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20
MAX_SLICES = 50_000
SLICES_PER_PAGE = 256


class RangePartitioner:
    """Range-partitions rows by a struct ``key`` into at most ``MAX_SLICES`` roughly equal slices.

    The boundaries come from a bounded sample and affect only load balancing. Unlike those of
    ``repartitionByRange`` they are literals, so a row is assigned the same slice in every scan.
    """

    def __init__(self, df: DataFrame, key: Column, min_rows: int = SAMPLES_PER_SLICE):
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        keys = df.select(key.alias("key"))
        row_count = keys.count()
        num_slices = min(
            partitions * SLICES_PER_PARTITION, row_count // min_rows, MAX_SLICES // 2
        )
        fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(row_count, 1))
        # PySpark ignores a keyword seed unless fraction is also passed by keyword.
        sample = keys.sample(fraction=fraction, seed=0)
        # Cap the sample at twice the maximum target size.
        sample = sample.limit((MAX_SLICES - 1) * SAMPLES_PER_SLICE)
        sorted_keys = sort_array(collect_list("key"))
        bounds = F.filter(
            sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        (self._cuts,) = sample.agg(
            transform(bounds, lambda bound: to_json(bound))
        ).first()
        # Give both sides the same type, including nullability, so comparisons don't copy the key.
        self._key_type = keys.schema["key"].dataType.simpleString()
        self._key = key.cast(self._key_type)
        self.count = len(self._cuts) + 1

    def has_hot_group(self, group: Sequence[str]) -> bool:
        """Return whether any group, defined by these leading key fields, fills an entire slice."""
        groups = (
            [bound.get(name) for name in group] for bound in map(json.loads, self._cuts)
        )
        return any(first == second for first, second in pairwise(groups))

    def first_key(self, slice_index: Column) -> Column:
        """Return a slice's lower bound, or null for slice 0 and indexes past the last slice."""
        return get(self._constant(self._cuts), slice_index - 1)

    def assign(
        self, df: DataFrame, output_col: str, page_size: int = SLICES_PER_PAGE
    ) -> DataFrame:
        """Add each row's 0-based slice index as ``output_col``.

        The boundary literal is repeated in every binary search step. If the slices span multiple
        pages, only page boundaries are inlined, and each row is joined to those within its page.
        """
        df = df.withColumn("_key", self._key)
        if self.count <= page_size:
            df = _search_boundaries(
                df, output_col, self._constant(self._cuts), len(self._cuts)
            )
            return with_non_null_column(df.drop("_key"), output_col, col(output_col))

        page_bounds = self._cuts[page_size - 1 :: page_size]
        page_start = col("_page") * page_size
        page_ids = df.sparkSession.range(len(page_bounds) + 1, numPartitions=1)
        inner_bounds = F.slice(
            self._constant(self._cuts), page_start + 1, page_size - 1
        )
        pages = page_ids.select(col("id").cast("int").alias("_page"))
        # Safe to broadcast: the pages hold fewer than MAX_SLICES keys in total.
        pages = broadcast(pages.withColumn("_cuts", inner_bounds))

        df = _search_boundaries(
            df, "_page", self._constant(page_bounds), len(page_bounds)
        )
        paged = with_non_null_column(df, "_page", col("_page")).join(pages, "_page")
        indexed = _search_boundaries(
            paged, output_col, col("_cuts"), page_size - 1
        ).drop("_key", "_cuts")
        return with_non_null_column(
            indexed, output_col, page_start + col(output_col)
        ).drop("_page")

    def _constant(self, bounds: Sequence[str]) -> Column:
        return from_json(lit(f"[{','.join(bounds)}]"), f"array<{self._key_type}>")


def _search_boundaries(
    df: DataFrame, output_col: str, bounds: Column, max_len: int
) -> DataFrame:
    """Add the number of sorted ``bounds`` (at most ``max_len``) at or below each row's ``_key``.

    The binary search is unrolled into one projection per step so that Spark generates code for it.
    A loop in a higher-order function would be interpreted, which is many times slower.
    """
    position = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_len.bit_length())):
        next_position = position + (1 << bit)
        can_advance = get(bounds, next_position - 1) <= col("_key")
        df = df.withColumn(
            output_col, when(can_advance, next_position).otherwise(position)
        )
    return df


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group."""
    return with_window_columns(df, order, group, running={output_col: lit(1)})


def with_window_columns(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running total, lag and lead columns per group, tolerating skewed groups.

    Args:
        df: shuffled once but scanned up to four times, so materialize it if it is expensive.
        order: string or numeric columns that sort each group ascending, without ties.
        group: string or integer grouping columns; empty to treat all rows as one group.
        running: output names mapped to non-null integers to sum through the current row.
        previous: output names mapped to expressions to lag; null in a group's first row.
        following: output names mapped to expressions to lead; null in a group's last row.
    """
    scan = _WindowScan(order, group, running or {}, previous or {}, following or {})
    partitioner = RangePartitioner(df, struct(*group, *order))
    if group and not partitioner.has_hot_group(group):
        return scan.by_group(df)
    return scan.by_slice(df, partitioner)


@dataclass(frozen=True)
class _WindowScan:
    order: Sequence[str]
    group: Sequence[str]
    running: Mapping[str, Column]
    previous: Mapping[str, Column]
    following: Mapping[str, Column]

    def by_group(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            self._over(Window.partitionBy(*self.group).orderBy(*self.order))
        )

    def by_slice(self, df: DataFrame, partitioner: RangePartitioner) -> DataFrame:
        slice_window = Window.partitionBy(*self.group, "_slice").orderBy(*self.order)
        columns = self._over(slice_window)
        carryover = col("_carried")
        for name in self.running:
            columns[name] += coalesce(carryover[name], lit(0))
        for offset_fn, names in ((lag, self.previous), (lead, self.following)):
            at_boundary = offset_fn("_slice").over(slice_window).isNull()
            for name in names:
                columns[name] = when(at_boundary, carryover[name]).otherwise(
                    columns[name]
                )

        # A struct makes the join null-safe. The literal keeps it valid with no grouping columns.
        group_key = struct(lit(0), *self.group)
        sliced = partitioner.assign(df, "_slice").withColumn("_group", group_key)
        # At most two groups touch a slice's boundaries, capping this at 2 * MAX_SLICES rows.
        carryover_df = broadcast(self._seams(sliced, partitioner))
        windowed = sliced.join(carryover_df, ["_group", "_slice"], "left").withColumns(
            columns
        )
        return windowed.select(*df.columns, *columns)

    def _over(self, window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{
                name: F.sum(expr).over(running_window)
                for name, expr in self.running.items()
            },
            **{name: lag(expr).over(window) for name, expr in self.previous.items()},
            **{name: lead(expr).over(window) for name, expr in self.following.items()},
        }

    def _seams(self, sliced: DataFrame, partitioner: RangePartitioner) -> DataFrame:
        """Compute per-slice running total offsets and lag/lead values for groups on a boundary."""

        def is_same_group(bound: Column) -> Column:
            matches = (bound[name].eqNullSafe(col(name)) for name in self.group)
            return reduce(and_, matches, lit(True))

        start, end = (
            partitioner.first_key(col("_slice") + offset) for offset in (0, 1)
        )
        window = Window.partitionBy("_group").orderBy("_slice")
        sort_key = struct(*self.order)
        preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
        carryover_cols = []
        for name, expr in self.running.items():
            carryover_cols.append(F.sum(F.sum(expr)).over(preceding_slices).alias(name))
        for name, expr in self.previous.items():
            carryover_cols.append(lag(max_by(expr, sort_key)).over(window).alias(name))
        for name, expr in self.following.items():
            carryover_cols.append(lead(min_by(expr, sort_key)).over(window).alias(name))
        return (
            sliced.filter(is_same_group(start) | is_same_group(end))
            .groupBy("_group", "_slice")
            .agg(struct(*carryover_cols).alias("_carried"))
        )
