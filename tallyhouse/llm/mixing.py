"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

See Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006: sorting documents by
exponential keys divided by their weights gives a weighted sample without replacement.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import Workspace, unwrap_rows, wrap_rows
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_row_number, with_window_columns
from tallyhouse.sources.scratch import materialize

MAX_EPOCHS = 3

_LEAST_QUALITY, _GREATEST_QUALITY = 1e-100, 1e100

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches the null source."""
    weight = when(lit(False), None)
    for name, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(name), float(value))
    return lambda sources: sources.withColumn(
        "weight", weight.otherwise(float(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("is_null", isnull("source").cast("int"))
        index = ((col("place") - 1) % len(weights)).cast("int")
        ranked = with_row_number(sources, "place", ["is_null", "source"])
        return ranked.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    quality: Column | None = None,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    The ``budget``, which defaults to the total corpus size, is allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed. A
    source contributes as many full epochs as fit. The remainder is sampled in key order for as long
    as each document brings the source closer to its target. Documents are never truncated.

    Returns every input row with ``size``, ``source_size``, ``target`` and ``repeats`` added,
    overwriting columns with those names. Null is treated as a regular source. A null or negative
    size counts as 0, and documents of size 0 are never selected. Sampling keys are derived from the
    seed, id, size and quality, so results are deterministic and rows that match on these values are
    selected or skipped together. Empty input gives empty output.

    Args:
        size: document size in the same unit as the budget, such as words or tokens.
        quality: sampling weight. Documents with a null, NaN or non-positive value are sampled last.
    """
    size = greatest(size.cast("bigint"), lit(0))
    quality = lit(1.0) if quality is None else quality.cast("double")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source_column).cast("string").alias("source"))
    df = wrap_rows(
        docs, origin=source_key, id=col(id_column), size=size, quality=quality
    )
    df = df.withColumn("key", _exponential_key(seed))

    with Workspace(docs.sparkSession) as workspace:
        key_sizes = df.groupBy("origin.source", "key").agg(F.sum("size").alias("size"))
        key_sizes = workspace.materialize(key_sizes)
        sources = key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = workspace.materialize(weighting(workspace.materialize(sources)))
        targets = _with_targets(sources, budget, max_epochs)
        plan = materialize(
            join_lookup(targets, _compute_cutoff_keys(key_sizes, targets), "origin")
        )

    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    repeats = when(
        col("size") > 0, col("epochs") + is_sampled.cast("bigint")
    ).otherwise(0)
    output_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unwrap_rows(
        join_lookup(df, plan, "origin"), {**output_columns, "repeats": repeats}
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Explode each :func:`plan_mix` row into ``repeats`` rows with a 1-based ``epoch``."""
    epochs = when(col("repeats") > 0, sequence(lit(1), "repeats"))
    return plan.withColumn("epoch", explode(epochs))


def _exponential_key(seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "id", "size", "quality"), 12)
    uniform = (bits + 0.5) / float(1 << 52)
    weight = greatest(nanvl("quality", lit(0.0)), lit(_LEAST_QUALITY))
    return -log(uniform) / least(weight, lit(_GREATEST_QUALITY))


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Increase the target per unit weight until the budget is met or all sources are capped."""
    weight = col("weight")
    source_size = col("source_size")
    max_size = source_size.cast("double") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_size
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(source_size),
            F.sum(when(is_capped, max_size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_scale = (
            (total_size if budget is None else budget) - (capped_size or 0)
        ) / uncapped_weight
        if next_scale <= scale:
            break
        scale = next_scale

    target = least(max_size, weight * scale)
    epochs = floor(target / greatest(source_size, lit(1)))
    return sources.select(
        struct("source").alias("origin"),
        source_size,
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * source_size).alias("rest"),
    )


def _compute_cutoff_keys(key_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the maximum key in each source's partial epoch. Skewed sources are summed in slices."""
    totals = with_window_columns(
        key_sizes, ["key"], ["source"], running={"so_far": col("size")}
    )
    totals = join_lookup(
        totals.withColumn("origin", struct("source")), targets, "origin"
    )
    sampled = totals.filter(col("so_far") - col("size") / 2 < col("rest"))
    return sampled.groupBy("origin").agg(F.max("key").alias("last_key"))
