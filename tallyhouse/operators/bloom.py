"""A distributed Bloom filter, stored as a DataFrame so that no single process has to hold it.

Each value is hashed to one block of eight 64-bit words and sets one bit per word (Putze, Sanders
and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building the filter is then
an aggregation by block, and probing it is a join. It uses about two bytes per value and has a
false positive rate of about 0.1%.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.joins import join_lookup

VALUES_PER_BLOCK = 32
WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


@dataclass(frozen=True)
class BloomTable:
    """A blocked Bloom filter, stored as its non-empty ``blocks`` and the total block count."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, row_count: int | None = None
    ) -> "BloomTable":
        """Build a filter on ``column``, sized for ``row_count`` (``df.count()`` by default)."""
        block_count = (
            df.count() if row_count is None else row_count
        ) // VALUES_PER_BLOCK + 1
        words = [bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()]
        return cls(
            df.groupBy(_block_index(column, block_count)).agg(*words), block_count
        )

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``output_col``, which is false only if the value is definitely not in the filter."""
        probed = join_lookup(
            df.select("*", _block_index(column, self.block_count)), self.blocks, "block"
        )
        is_set = [
            col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
        ]
        return probed.select(
            *df.columns, reduce(and_, is_set).eqNullSafe(True).alias(output_col)
        )


def _block_index(column: str, block_count: int) -> Column:
    return pmod(xxhash64(lit("block"), column), lit(block_count)).alias("block")


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each derived from six bits of the value's hash."""
    return {
        word: call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(xxhash64(column), 6 * index).bitwiseAND(63).cast("int"),
        )
        for index, word in enumerate(WORD_COLUMNS)
    }
