"""Prefilters for joining a batch to a much larger table without shuffling the whole table."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, posexplode, xxhash64

from tallyhouse.operators.bloom import BloomTable

# Maximum keys to broadcast as hashes (8 bytes each) and as a Bloom filter (about 3 bytes each).
MAX_HASHED_KEYS = 500_000
MAX_FILTERED_KEYS = 50_000_000


def prefilter_by_key(
    table: DataFrame, batch: DataFrame, on: Sequence[str], batch_size: int | None = None
) -> DataFrame:
    """Drop most rows of ``table`` that have no match in ``batch``, ahead of an exact join.

    The table is filtered during the scan, using the batch's key hashes or a Bloom filter. The
    filter's size depends only on ``batch_size``, which defaults to ``batch.count()``. If the batch
    exceeds the broadcast limits, the table is returned unfiltered.
    """
    batch_size = batch.count() if batch_size is None else batch_size
    return prefilter_by_any_key(table, batch, [on], batch_size).drop("matched_by")


def prefilter_by_any_key(
    table: DataFrame, batch: DataFrame, keys: Sequence[Sequence[str]], batch_size: int
) -> DataFrame:
    """Prefilter like :func:`prefilter_by_key`, on multiple join keys in one scan.

    A row is returned once per key that may match, with that key's index in ``matched_by``.
    """
    hashes = posexplode(array(*(xxhash64(*key) for key in keys)))
    hashes = hashes.alias("matched_by", "_sought")
    hash_count = batch_size * len(keys)
    candidates = table.select("*", hashes)
    batch_hashes = batch.select(hashes).select("_sought")
    if hash_count <= MAX_HASHED_KEYS:
        candidates = candidates.join(broadcast(batch_hashes), "_sought", "left_semi")
    elif hash_count <= MAX_FILTERED_KEYS:
        bloom_filter = BloomTable.build(batch_hashes, "_sought", hash_count)
        bloom_filter = replace(bloom_filter, blocks=broadcast(bloom_filter.blocks))
        candidates = bloom_filter.probe(candidates, "_sought", "_maybe").filter(
            "_maybe"
        )
    return candidates.select(*table.columns, "matched_by")
