"""Helpers for writing small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.schema import ORDER_ARCHIVE, TableSpec

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_DEFAULTS = {"md5_hash": "0" * 32, "dv_load_timestamp": "2024-01-01T00:00:00"}


def table_path(folder: Path | str, spec: TableSpec) -> Path:
    return (
        Path(folder)
        / f"{'order_archive' if spec == ORDER_ARCHIVE else spec.name}.parquet"
    )


def append_rows(folder: Path | str, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as one Parquet file. Omitted columns without a default are null."""
    path = table_path(folder, spec)
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
    )
    table = pa.Table.from_pylist([{**_DEFAULTS, **row} for row in rows], schema)
    pq.write_table(table, path / f"part-{len(list(path.iterdir())):03d}.parquet")


def read_rows(folder: Path | str, spec: TableSpec) -> list[dict]:
    return pq.read_table(table_path(folder, spec)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in collect_rows(selected_df.coalesce(1).sort(*selected_df.columns))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(folder: Path | str, statement: str) -> list[dict]:
    """Run DuckDB SQL with each table in the data folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping]
) -> None:
    """Assert that rows and column names match, ignoring order and with a tolerance for doubles."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_get_non_float_values),
        sorted(expected, key=_get_non_float_values),
        strict=False,
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_non_float_values(row: Mapping) -> list[str]:
    return [repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
