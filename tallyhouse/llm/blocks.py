"""Pairwise comparison of arbitrarily large groups in tasks of bounded size.

Similarity operators bucket their rows into *cells* and list the cell pairs that may contain matches.
Each cell is salted into as many *blocks* as its size requires. A *block pair* is a row with two
blocks from paired cells; block pairs are distributed across the cluster and processed one at a time.

A block is shuffled once per pair, so larger blocks reduce shuffle volume. A task can split blocks
into *pages* and compare those pairwise, which keeps comparisons small without another shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, pmod, struct, when, xxhash64

from tallyhouse.operators.joins import join_lookup

_ROWS_PER_BATCH = 1 << 16

Block = pa.StructScalar
Columns = tuple[np.ndarray, ...]
Paginator = Callable[[Block], list[Block]]


def pack_blocks(
    df: DataFrame, cell: Column, member: Column, cost: Column, capacity: int
) -> DataFrame:
    """Group each cell's members into blocks (``cell``, ``part``, ``cost``, ``members``).

    Members must be distinct structs. They are hash-partitioned so that the total cost of a block
    is at most roughly ``capacity``.
    """
    df = df.select(cell.alias("cell"), member.alias("member"), cost.alias("cost"))
    block_counts_df = df.groupBy("cell").agg(
        ceil(F.sum("cost") / capacity).alias("parts")
    )
    return (
        join_lookup(df, block_counts_df, "cell", "inner")
        .groupBy("cell", pmod(xxhash64("member"), "parts").alias("part"))
        .agg(F.sum("cost").alias("cost"), collect_list("member").alias("members"))
    )


def pair_blocks(blocks_df: DataFrame, cell_pairs_df: DataFrame) -> DataFrame:
    """Return the block pairs (``left``, ``right``, ``is_same``) for the given cell pairs.

    Args:
        blocks_df: materialized output of :func:`pack_blocks`, optionally with extra columns.
        cell_pairs_df: two columns of cells. Each pair is listed once, in either order.
    """
    block_keys_df = blocks_df.select(
        "cell", struct("cell", "part", "cost").alias("name")
    )
    pairs_df = join_lookup(
        cell_pairs_df.toDF("cell", "other_cell"), block_keys_df, "cell", "inner"
    )
    pairs_df = join_lookup(
        pairs_df.select("other_cell", "name").toDF("cell", "one"),
        block_keys_df,
        "cell",
        "inner",
    )
    key_a, key_b = col("one"), col("name")
    pairs_df = pairs_df.filter(
        (key_a["cell"] != key_b["cell"]) | (key_a["part"] <= key_b["part"])
    )

    # Shuffle the smaller block to the larger. For similar sizes, choose by hash to balance the load.
    should_shuffle_a = (
        key_a["cost"] * (1 + 3 * pmod(xxhash64(key_a, key_b), 2)) <= 2 * key_b["cost"]
    )
    oriented_pairs_df = pairs_df.select(
        when(should_shuffle_a, key_a).otherwise(key_b).alias("guest"),
        when(should_shuffle_a, key_b).otherwise(key_a).alias("host"),
        (key_a == key_b).alias("is_same"),
    ).repartition(blocks_df.sparkSession.sparkContext.defaultParallelism)

    block_lookup_df = blocks_df.select(struct("cell", "part", "cost"), struct("*"))
    with_left_df = join_lookup(
        oriented_pairs_df, block_lookup_df.toDF("guest", "left"), "guest", "inner"
    )
    block_pairs_df = join_lookup(
        with_left_df, block_lookup_df.toDF("host", "right"), "host", "inner"
    )
    return block_pairs_df.select("left", "right", "is_same")


def one_page(block: Block) -> list[Block]:
    return [block]


def map_block_pairs(
    block_pairs_df: DataFrame,
    pair_fn: Callable[[Block, Block, bool], Iterator[Columns]],
    *output_cols: str,
    pages: Paginator = one_page,
) -> DataFrame:
    """Apply ``pair_fn(left, right, is_same)`` and return its rows as bigint ``output_cols``.

    Both blocks in a pair are split with ``pages``, and ``pair_fn`` is called once per page pair.
    """

    def iter_page_pairs(batch: pa.RecordBatch) -> Iterator[tuple[Block, Block]]:
        for left, right, is_same in zip(*batch.columns, strict=True):
            if is_same.as_py():
                yield from combinations_with_replacement(pages(left), 2)
            else:
                yield from product(pages(left), pages(right))

    def to_record_batch(buffer: list[Columns]) -> pa.RecordBatch:
        columns = [
            np.concatenate(chunks, dtype=np.int64)
            for chunks in zip(*buffer, strict=True)
        ]
        return pa.record_batch(columns, names=output_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for left, right in iter_page_pairs(batch):
                for columns in pair_fn(left, right, left is right):
                    buffer.append(columns)
                    buffer_size += len(columns[0]) + 1
                    if buffer_size >= _ROWS_PER_BATCH:
                        yield to_record_batch(buffer)
                        buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return block_pairs_df.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in output_cols)
    )


def member_field(block: Block, name: str) -> pa.Array:
    return block["members"].values.field(name)
