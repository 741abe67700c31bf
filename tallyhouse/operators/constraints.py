"""Checks for primary key, foreign key and column width constraints that Parquet cannot enforce."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.narrowing import prefilter_by_key
from tallyhouse.schema import ForeignKey, TableSpec
from tallyhouse.sources.scratch import materialize


def key_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count ``rows`` and ``over_wide_rows`` per primary key value and flag key violations.

    The ``problem`` column is ``null_key``, ``repeated``, or null for a valid key.
    """
    violation = when(_has_null_key(spec), "null_key").when(col("rows") > 1, "repeated")
    return (
        df.groupBy(*spec.key)
        .agg(
            count("*").alias("rows"),
            count_if(_exceeds_max_width(spec)).alias("over_wide_rows"),
        )
        .withColumn("problem", violation)
    )


def deduplicate_and_check_key(
    df: DataFrame, spec: TableSpec, metrics: Observation
) -> DataFrame:
    """Deduplicate rows and validate the primary key in a single shuffle on that key.

    ``metrics`` records ``row_count``, ``bad_primary_keys`` and ``over_wide_rows``. The minimum row
    per key is kept, so the result contains all distinct rows only if every key is valid. Duplicates
    affect neither aggregate, which lets Spark eliminate a trailing ``distinct`` on ``df``.
    """
    values = struct(*(name for name in spec.columns if name not in spec.key))
    min_max = df.groupBy(*spec.key).agg(
        F.min(values).alias("_least"), F.max(values).alias("_most")
    )
    is_invalid = _has_null_key(spec) | (col("_least") != col("_most"))
    deduped = min_max.select(
        *spec.key, "_least.*", is_invalid.alias("_is_bad")
    ).observe(
        metrics,
        count("*").alias("row_count"),
        count_if("_is_bad").alias("bad_primary_keys"),
        count_if(_exceeds_max_width(spec)).alias("over_wide_rows"),
    )
    return deduped.select(*spec.columns)


def find_foreign_key_violations(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the constraint name, primary key and missing value of each foreign key violation.

    Null values pass. All constraints are checked together on the distinct values, so a hot key is
    looked up once. The missing values, usually few, are then joined back to their source rows. That
    join covers only the columns with violations and prefilters rows during the scan.
    """

    def reference_cols(fk: ForeignKey) -> list[Column]:
        value = col(fk.column).cast("string")
        return [lit(fk.name).alias("constraint_name"), value.alias("missing_value")]

    def unpivot_keys(foreign_keys: Iterable[ForeignKey]) -> DataFrame:
        references = inline(
            array(*(struct(*reference_cols(fk)) for fk in foreign_keys))
        )
        return df.select(*spec.key, references).filter(col("missing_value").isNotNull())

    join_keys = ["constraint_name", "missing_value"]
    refs = unpivot_keys(spec.foreign_keys)
    known = union_all(
        parents[fk.parent].select(*reference_cols(fk)) for fk in spec.foreign_keys
    )
    values = union_all(
        [refs.select(*join_keys), known.withColumn("is_known", lit(True))]
    )
    parent_counts = values.groupBy(*join_keys).agg(
        count("is_known").alias("parent_rows")
    )
    metrics = Observation()
    fk_names = [fk.name for fk in spec.foreign_keys]
    count_exprs = (
        count_if(col("constraint_name") == name).alias(name) for name in fk_names
    )
    missing = parent_counts.filter(col("parent_rows") == 0).select(*join_keys)
    missing = materialize(missing.observe(metrics, *count_exprs))

    missing_counts = metrics.get
    violations = refs.limit(0)
    if any(missing_counts.values()):
        candidates = unpivot_keys(
            fk for fk in spec.foreign_keys if missing_counts[fk.name]
        )
        candidates = prefilter_by_key(
            candidates, missing, join_keys, sum(missing_counts.values())
        )
        violations = join_lookup(candidates, missing, join_keys, "left_semi")
    return violations.select("constraint_name", *spec.key, "missing_value")


def _has_null_key(spec: TableSpec) -> Column:
    return _any(col(name).isNull() for name in spec.key)


def _exceeds_max_width(spec: TableSpec) -> Column:
    return _any(
        length(field.name) > field.width for field in spec.fields if field.width
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
