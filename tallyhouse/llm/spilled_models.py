"""Estimate arbitrarily large Kneser-Ney models in Spark and query them via memory-mapped files.

Table entries are sorted by hash and collected one shard at a time. Entries that exceed the memory
limit spill to files that Spark copies to each executor and deletes when the application ends.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    lit,
    size,
)

from tallyhouse.llm.arrays import find, lengths_to_offsets, run_offsets
from tallyhouse.llm.frames import Workspace
from tallyhouse.llm.kneser_ney import CharacterModel, HashTable, gram_hashes
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup

SHARD_ENTRIES = 1_000_000

# Flipping the sign bit makes Spark's signed integers sort in the same order as the unsigned hashes.
_SIGN_BIT = np.uint64(1 << 63)
_FILE_DTYPES = {"keys": np.uint64, "values": np.float32}

Run = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpilledTable(HashTable):
    """A hash table whose highest keys are spilled to slice ``span`` of the files named ``stem``."""

    stem: str
    span: slice

    def get(self, hashes: np.ndarray) -> np.ndarray:
        keys, values = (
            np.memmap(_resolve_spark_file(f"{self.stem}.{suffix}"), dtype, "r")[
                self.span
            ]
            for suffix, dtype in _FILE_DTYPES.items()
        )
        positions = find(keys, hashes)
        return np.where(positions < 0, super().get(hashes), values[positions])


def estimate_spilled(
    workspace: Workspace,
    counts: DataFrame,
    num_models: int,
    order: int,
    max_in_memory: int,
) -> list[CharacterModel]:
    """Estimate each model as :meth:`CharacterModel.estimate` does, without collecting the counts.

    Args:
        counts: Positive ``count`` per ``model`` and ``gram``, with models numbered from 0.
        max_in_memory: Maximum number of entries per table to keep in memory.
    """
    runs = _iter_sorted_runs(
        workspace, _compute_entries(workspace, counts, order), order
    )
    tables = _build_tables(
        counts.sparkSession.sparkContext, runs, 2 * num_models * order, max_in_memory
    )
    masses, backoffs = tables[::2], tables[1::2]
    return [
        CharacterModel(masses[start : start + order], backoffs[start : start + order])
        for start in range(0, num_models * order, order)
    ]


def _compute_entries(workspace: Workspace, counts: DataFrame, order: int) -> DataFrame:
    """Compute probability masses and backoff weights as (``table``, ``gram``, ``value``) rows.

    Tables are numbered by model and level, with even IDs for masses and odd IDs for backoffs.
    """
    levels = [counts]
    for length in range(order - 1, 0, -1):
        # Lower-order n-grams use continuation counts: the number of distinct preceding symbols.
        continuation_counts = (
            levels[-1]
            .groupBy("model", F.slice("gram", 2, length).alias("gram"))
            .count()
        )
        levels.append(workspace.materialize(continuation_counts))
    level = size("gram") - 1
    grams = union_all(levels).withColumns(
        {
            "table": 2 * (col("model") * order + level),
            "context": F.slice("gram", 1, level),
        }
    )
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = grams.groupBy("table").agg((n1 / (n1 + 2 * n2)).alias("discount"))
    contexts = grams.groupBy("table", "context").agg(
        F.sum("count").alias("total"), count("*").alias("followers")
    )
    contexts = workspace.materialize(join_lookup(contexts, discounts, "table", "inner"))

    # Force a sort-merge join: contexts compress so well that Spark would broadcast too many rows.
    grams = join_lookup(grams, contexts.hint("merge"), ["table", "context"], "inner")
    mass = (col("count") - col("discount")) / col("total")
    backoff = col("discount") * col("followers") / col("total")
    masses = grams.select("table", "gram", mass.alias("value"))
    return masses.union(contexts.select(col("table") + 1, "context", backoff))


def _iter_sorted_runs(
    workspace: Workspace, entries: DataFrame, order: int
) -> Iterator[Run]:
    """Yield all entries as (table ID, hashes, values) runs, sorted by table and hash."""

    @arrow_udf("bigint")
    def compute_sort_keys(grams: pa.Array) -> pa.Array:
        symbols = grams.flatten().to_numpy().view(np.uint32).reshape(-1, order)
        return pa.array((gram_hashes(symbols) ^ _SIGN_BIT).view(np.int64))

    # Left-padding with zeros does not change the hash.
    padded = concat(array_repeat(lit(0), order - size("gram")), "gram")
    keyed = entries.select(
        "table", compute_sort_keys(padded).alias("key"), col("value").cast("float")
    )
    keyed = workspace.materialize(keyed)
    shards = keyed.repartitionByRange(
        keyed.count() // SHARD_ENTRIES + 1, "table", "key"
    )
    shards = workspace.materialize(shards.sortWithinPartitions("table", "key"))
    for path in sorted(shards.inputFiles()):
        shard = entries.sparkSession.read.schema(shards.schema).parquet(path).toArrow()
        shard = shard.sort_by([("table", "ascending"), ("key", "ascending")])
        table_ids, keys, values = (column.to_numpy() for column in shard.columns)
        for start, stop in pairwise(run_offsets(table_ids)):
            yield table_ids[start], keys[start:stop].view(
                np.uint64
            ) ^ _SIGN_BIT, values[start:stop]


def _build_tables(
    sc: SparkContext, runs: Iterator[Run], num_tables: int, max_in_memory: int
) -> list[HashTable]:
    """Build the tables, spilling entries past the limit to two files shipped to the executors."""
    spill_dir = Path(
        tempfile.mkdtemp(prefix="grams-", dir=SparkFiles.getRootDirectory())
    )
    paths = [spill_dir / f"{spill_dir.name}.{suffix}" for suffix in _FILE_DTYPES]
    in_memory_keys = [np.empty(0, np.uint64)] * num_tables
    # Unseen n-grams default to a mass of 0, and unseen contexts to a backoff weight of 1.
    in_memory_values = [
        np.array([table_id % 2], np.float32) for table_id in range(num_tables)
    ]
    spill_counts = np.zeros(num_tables, np.int64)
    with paths[0].open("wb") as key_file, paths[1].open("wb") as value_file:
        for table_id, keys, values in runs:
            free_slots = max_in_memory - len(in_memory_keys[table_id])
            in_memory_keys[table_id] = np.append(
                in_memory_keys[table_id], keys[:free_slots]
            )
            in_memory_values[table_id] = np.insert(
                in_memory_values[table_id], -1, values[:free_slots]
            )
            keys[free_slots:].tofile(key_file)
            values[free_slots:].tofile(value_file)
            spill_counts[table_id] += len(keys[free_slots:])
    for path in paths:
        sc.addFile(str(path))
    spans = pairwise(lengths_to_offsets(spill_counts).tolist())
    return [
        (
            SpilledTable(*arrays, spill_dir.name, slice(start, stop))
            if start < stop
            else HashTable(*arrays)
        )
        for *arrays, (start, stop) in zip(
            in_memory_keys, in_memory_values, spans, strict=True
        )
    ]


def _resolve_spark_file(name: str) -> Path:
    """Return the local path of a file distributed with ``SparkContext.addFile``.

    In a task, ``SparkFiles`` may point to a per-session subdirectory, so fall back to its parent.
    """
    path = Path(SparkFiles.get(name))
    return path if path.exists() else path.parent.parent / name
