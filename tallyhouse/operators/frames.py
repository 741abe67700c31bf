"""Helpers for building and transforming DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.schema import TableSpec


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from rows of strings, numbers and lists.

    The rows are embedded in the plan as one literal; ``createDataFrame`` would start Python workers.
    """
    schema = StructType.fromDDL(ddl)
    records = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    parsed = from_json(lit(records), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def with_non_null_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column and drop the rows where it is null, evaluating ``expr`` only once.

    Predicate pushdown copies an expression into a filter on its result, doubling the parsing cost.
    ``explode`` prevents this: a filter cannot be pushed below the generator producing its column.
    """
    return df.withColumn(output_col, explode(array(expr))).filter(
        col(output_col).isNotNull()
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, exprs: Mapping[str, Column | str]
) -> DataFrame:
    """Select and cast columns to match the table schema. Values that overflow become null."""
    return df.select(
        *(
            _as_column(exprs[field.name]).try_cast(field.type).alias(field.name)
            for field in spec.fields
        )
    )


def grand_total(df: DataFrame, column: str) -> Column:
    """Return a column's sum as a scalar subquery, avoiding a single-partition window."""
    return df.agg(F.sum(column)).scalar()


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
