"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

from tallyhouse.sources.scratch import Scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space for a multi-step operator that materializes a table after each step.

    Inside the ``with`` block, Spark deletes a step's shuffle files as soon as its table is written.
    Executors therefore only need disk space for the largest step, not for all steps combined.
    """

    def __enter__(self) -> "Workspace":
        self._cleanup_before = self._spark.conf.get(_SHUFFLE_CLEANUP)
        self._spark.conf.set(_SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP, self._cleanup_before)
        super().__exit__(*exc_info)


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash of a large value, for use as a compact join or grouping key."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def wrap_rows(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_columns = (column.alias(name) for name, column in working_columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unwrap_rows(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and add ``result_columns``.

    A result column overwrites an input column of the same name, ignoring case.
    """
    result_names = {name.lower(): name for name in result_columns}
    input_names = df.schema["row"].dataType.names
    columns = {
        result_names.get(name.lower(), name): col("row")[name] for name in input_names
    }
    columns |= {name: col(f"result_{name}") for name in result_columns}
    # Compute the results first: in a single projection, a lambda in a result expression could
    # resolve a working column's name to the caller's column.
    result_df = df.withColumns(
        {f"result_{name}": value for name, value in result_columns.items()}
    )
    return result_df.select(*(column.alias(name) for name, column in columns.items()))


def bounded_sample(
    df: DataFrame, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, independently of partitioning.

    Rows are pre-filtered on the hash, so the total number shuffled stays close to the sample size.
    """
    row_count = df.count() if row_count is None else row_count
    normalized_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / float(1 << 53)
    fraction = (2 * max_rows + 100) / max(row_count, 1)
    return (
        df.filter(normalized_hash < fraction)
        .distinct()
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
