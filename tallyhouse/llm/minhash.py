"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm import linkage
from tallyhouse.llm.arrays import Ragged, mix64, slices_by_weight
from tallyhouse.llm.batches import (
    BATCH_BYTES,
    slices_by_bytes,
    sanitize_text,
    utf8_bytes,
)
from tallyhouse.llm.frames import Workspace, digest
from tallyhouse.llm.jaccard_join import group_by_jaccard
from tallyhouse.llm.shingles import (
    DEFAULT_SHINGLE_WIDTH,
    SIMILARITY_THRESHOLD,
    JaccardThreshold,
    shingle_sets,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.narrowing import prefilter_by_key
from tallyhouse.sources.scratch import materialize

_SIGNATURE_DTYPE = np.dtype(">u4")


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of ``bands * band_size`` 32-bit values over ``width``-word shingles.

    Each value is the minimum of a text's shingle hashes under one permutation ``a * x + b`` of the
    32-bit integers. The probability that two texts match on a value approximates their Jaccard
    similarity. With the default bands, the false negative rate at similarity 0.75 is about 5e-6.
    """

    bands: int = 32
    band_size: int = 4
    width: int = DEFAULT_SHINGLE_WIDTH
    seed: int = 0

    @property
    def permutations(self) -> int:
        return self.bands * self.band_size

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the full text's binary signature. All bits are set for null or wordless text."""

        # Not an iterator UDF, so that all signatures in a row share one Python worker.
        @arrow_udf("binary")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            chunks = slices_by_bytes(texts, BATCH_BYTES)
            rows = (row for chunk in chunks for row in self._least_values(texts[chunk]))
            return pa.array([row.tobytes() for row in rows], pa.binary())

        return compute_signatures(sanitize_text(text))

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity as the fraction of matching values in two signatures.

        Returns null if either is null. Uses native Spark functions to avoid a second Python worker.
        """
        size = lit(_SIGNATURE_DTYPE.itemsize)
        starts = sequence(lit(1), lit(len(self._blank)), size)

        def estimate_similarity(pair: Column) -> Column:
            def matches_at(start: Column) -> Column:
                return pair[0].substr(start, size) == pair[1].substr(start, size)

            match_ratio = F.size(F.filter(starts, matches_at)) / self.permutations
            return when(pair[0].isNotNull() & pair[1].isNotNull(), match_ratio)

        # Bind the signatures to a lambda argument so each is evaluated once, not once per value.
        return transform(array(array(left, right)), estimate_similarity)[0]

    def band_keys(self, signature: Column) -> Column:
        """Hash each LSH band. Returns null for the signature of a text with no words."""
        size = self.band_size * _SIGNATURE_DTYPE.itemsize
        bands = (
            substring(signature, 1 + band * size, size) for band in range(self.bands)
        )
        keys = (xxhash64(lit(index), band) for index, band in enumerate(bands))
        return when(signature != lit(self._blank), array(*keys))

    @property
    def _blank(self) -> bytes:
        return b"\xff" * self.permutations * _SIGNATURE_DTYPE.itemsize

    def _least_values(self, texts: pa.Array) -> np.ndarray:
        sets = shingle_sets(texts, self.width)
        shingles = sets.values.astype(np.uint32)
        nonempty_rows = np.flatnonzero(sets.lengths)
        starts = sets.offsets[nonempty_rows]
        permuted = np.empty_like(shingles)
        seeds = np.arange(2 * self.permutations, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        minima = np.full(
            (len(texts), self.permutations), np.iinfo(np.uint32).max, _SIGNATURE_DTYPE
        )
        for column, (factor, shift) in enumerate(
            mix64(seeds).astype(np.uint32).reshape(-1, 2)
        ):
            np.multiply(shingles, factor | np.uint32(1), out=permuted)
            permuted += shift
            minima[nonempty_rows, column] = np.minimum.reduceat(permuted, starts)
        return minima


def group_by_minhash(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: MinHash | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group LSH candidate documents whose Jaccard similarity is at least ``threshold``.

    Returns one row per input row: its id, and the minimum id in its group as ``component_id``.
    Null texts and texts with no words form singleton groups. Duplicate rows share a group, and
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input gives empty output.

    Buckets are never capped or expanded into all pairs. Members are verified against one
    representative (``head``), so a bucket of near duplicates takes linear work. If any member fails
    verification, links could be missed, so all members of such buckets also go through an exact
    Jaccard join.
    """
    minhash = minhash or MinHash()
    jaccard = JaccardThreshold(threshold)
    df = docs.select(col(id_column), col(text_column), digest(text_column))
    df = df.toDF("id", "text", "digest")
    with Workspace(docs.sparkSession) as workspace:
        banded = df.withColumn("fingerprint", minhash.fingerprint("text"))
        banded = banded.withColumn("bands", minhash.band_keys(col("fingerprint")))
        nodes = workspace.materialize(
            linkage.collapse_exact_duplicates(banded, "bands")
        ).dropna(subset="bands")
        entries = workspace.materialize(_find_candidate_buckets(nodes))

        candidates = nodes.join(entries.select("node").distinct(), "node").select(
            "node", "digest"
        )
        texts = workspace.materialize(
            _get_candidate_texts(workspace.materialize(candidates), df)
        )
        verified = workspace.materialize(
            _verify_candidates(entries, texts, jaccard, minhash.width)
        )

        unresolved = workspace.materialize(
            _filter_to_unresolved_buckets(texts, entries, verified)
        )
        joined = group_by_jaccard(
            unresolved, threshold, minhash.width, id_column="node"
        )
        links = verified.filter("is_linked").select("node", col("head").alias("anchor"))
        links = links.union(joined.select("node", "component_id")).withColumn(
            "links", lit(1)
        )

        groups = linkage.assign_components(nodes, links).select(
            "digest", "component_id"
        )
        grouped = join_lookup(df, groups, "digest").select(
            "id", coalesce("component_id", "id")
        )
        return materialize(grouped.toDF(id_column, "component_id"))


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node LSH ``bucket``, with its minimum node as ``head``."""
    entries = nodes.select("node", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("head"), count("*").alias("size")
    )
    return join_lookup(
        entries, buckets.filter(col("size") > 1).drop("size"), "bucket", "inner"
    )


def _get_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = prefilter_by_key(docs.drop("id"), candidates, ["digest"]).dropDuplicates(
        ["digest"]
    )
    return texts.join(candidates, "digest").select(
        "node", sanitize_text("text").alias("text")
    )


def _verify_candidates(
    entries: DataFrame, texts: DataFrame, jaccard: JaccardThreshold, width: int
) -> DataFrame:
    """Compute ``is_linked`` for each ``node`` and bucket ``head`` by exact shingle similarity."""

    @arrow_udf("boolean")
    def are_linked(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        linked = np.zeros(len(left_texts), bool)
        pair_bytes = utf8_bytes(left_texts).lengths + utf8_bytes(right_texts).lengths
        for chunk in slices_by_weight(pair_bytes, BATCH_BYTES):
            left = shingle_sets(left_texts[chunk], width)
            right = shingle_sets(right_texts[chunk], width)
            row_ids = np.append(left.owners, right.owners)
            combined = Ragged.from_owners(
                np.append(left.values, right.values), row_ids, len(left)
            )
            overlap = combined.lengths - combined.distinct().lengths
            linked[chunk] = jaccard.links(overlap, left.lengths, right.lengths)
        return pa.array(linked)

    pairs = entries.filter(col("node") != col("head")).select("node", "head").distinct()
    pairs = join_lookup(pairs, texts, "node", "inner")
    pairs = join_lookup(pairs, texts.toDF("head", "head_text"), "head", "inner")
    return pairs.select(
        "node", "head", are_linked("text", "head_text").alias("is_linked")
    )


def _filter_to_unresolved_buckets(
    texts: DataFrame, entries: DataFrame, verified: DataFrame
) -> DataFrame:
    failed = entries.join(
        verified.filter(~col("is_linked")), ["node", "head"], "left_semi"
    )
    members = join_lookup(
        entries, failed.select("bucket").distinct(), "bucket", "left_semi"
    )
    return texts.join(members.select("node").distinct(), "node")
