"""Placeholder rows for late-arriving members of the product, user and seller dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from tallyhouse.functions.text import MISSING_LABEL
from tallyhouse.operators.frames import conform_to_schema, union_all
from tallyhouse.operators.joins import find_new_rows
from tallyhouse.schema import DIM_PRODUCT, DIM_SELLER, DIM_USER, Field, TableSpec, text

PLACEHOLDER_DIMENSIONS = (DIM_PRODUCT, DIM_USER, DIM_SELLER)
PLACEHOLDERS = TableSpec(
    "Placeholder_Members",
    (
        text("table_name"),
        text("member_id"),
        Field("line_count", "bigint"),
        Field("revenue", "decimal(20,2)"),
        Field("first_time_key", "int"),
    ),
    key=("table_name", "member_id"),
)


def find_missing_members(
    sales: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return IDs referenced by sales but missing from their dimension, with their sales totals."""

    def find_missing_in_dimension(spec: TableSpec) -> DataFrame:
        (key,) = spec.key
        sales_by_member = sales.filter(isnotnull(key)).groupBy(key)
        totals = sales_by_member.agg(
            count("*").alias("lines"),
            F.sum("Price").alias("sold"),
            F.min("TimeKey").alias("day"),
        )
        column_mapping = {
            "table_name": lit(spec.name),
            "member_id": key,
            "line_count": "lines",
            "revenue": coalesce("sold", lit(0)),
            "first_time_key": "day",
        }
        return conform_to_schema(
            find_new_rows(totals, dimensions[spec], spec.key),
            PLACEHOLDERS,
            column_mapping,
        )

    return union_all(map(find_missing_in_dimension, PLACEHOLDER_DIMENSIONS))


def build_placeholder_rows(missing_members: DataFrame, spec: TableSpec) -> DataFrame:
    """Build one dimension's placeholder rows from the output of :func:`find_missing_members`.

    All non-key columns are null, except the product category, which is ``N/A``.
    """
    column_mapping = dict.fromkeys(spec.columns, lit(None))
    column_mapping |= {
        spec.key[0]: col("member_id"),
        "ProductCategory": lit(MISSING_LABEL),
    }
    return conform_to_schema(
        missing_members.filter(col("table_name") == spec.name), spec, column_mapping
    )
