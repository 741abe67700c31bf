"""Label formatting and other string expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    split,
    upper,
    when,
)

MISSING_LABEL = "N/A"


def underscores_to_spaces(label: Column | str) -> Column:
    """Replace underscores with spaces: ``credit_card`` becomes ``credit card``."""
    return replace(label, lit("_"), lit(" "))


def fill_missing_label(label: Column | str) -> Column:
    """Replace null with ``N/A``. Empty strings are left unchanged."""
    return coalesce(label, lit(MISSING_LABEL))


def is_blank(value: Column) -> Column:
    """Check whether a string is empty or contains only ASCII whitespace."""
    return value.rlike(r"^\s*+\z")


def is_non_empty(col_name: str) -> Column:
    """Check that an id column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def parse_flag(flag: Column | str) -> Column:
    """Map ``TRUE`` to 1 and ``FALSE`` to 0, ignoring case. Any other value returns null."""
    normalized = upper(flag)
    return when(normalized == "TRUE", 1).when(normalized == "FALSE", 0)


def matching_column_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the column names whose condition is true, in mapping order."""
    joined = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return array_remove(split(joined, ","), "")
