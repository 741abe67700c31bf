"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence, sqrt, xxhash64


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits the skewed partitions of ``df`` across tasks. However, it will not split a join that
    shares its partitioning with an adjacent join, aggregate or window on the same key. Adding the
    key's hash to the join keys forces separate shuffles, so this join can always be split.

    The key columns must have the same names and types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    hashed_df, hashed_lookup = (
        side.withColumn("_key_hash", key_hash) for side in (df, lookup)
    )
    return hashed_df.join(hashed_lookup, ["_key_hash", *join_keys], how).drop(
        "_key_hash"
    )


def find_new_rows(
    candidates: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the candidate rows whose key is not in ``existing``."""
    return candidates.join(existing.select(*key_cols), list(key_cols), "left_anti")


def join_top_ranked(df: DataFrame, rankings: DataFrame, on: str) -> DataFrame:
    """Join each row to the matching ``rankings`` whose 1-based ``rank`` is at most its ``depth``.

    Rankings are split into blocks at perfect squares, and each row joins only the blocks it needs.
    This limits reads past ``depth`` and spreads both long rankings and large depths across tasks.
    """
    required_blocks = sequence(lit(1), floor(sqrt("depth")))
    joined = join_lookup(
        df.withColumn("_block", explode(required_blocks)),
        rankings.withColumn("_block", floor(sqrt("rank"))),
        [on, "_block"],
        "inner",
    )
    return joined.filter(col("rank") <= col("depth")).drop("_block")
