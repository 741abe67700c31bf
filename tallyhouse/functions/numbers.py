"""Numeric parsing for raw feed values, and exact percentages.

Spark's casts accept formats that are invalid in feeds (``1d``, ``0x1p3``, ``nan``), so every parser
validates the format first. Unparseable values return null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_NULL_PATTERN = r"(?i)^\s*+(?:null)?\s*+\z"


def is_null_marker(cell: Column) -> Column:
    """Check whether a value is blank or ``NULL``, which exports use for missing numbers."""
    return cell.rlike(_NULL_PATTERN)


def _parse_double(cell: Column) -> Column:
    return when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def finite_double(cell: Column) -> Column:
    """Parse to the nearest double, returning null on overflow."""
    value = _parse_double(cell)
    return when(F.abs(value) < math.inf, value)


def parse_decimal(cell: Column, decimal_type: str) -> Column:
    """Parse to ``decimal_type``, rounding to its scale. Use for money that needs exact cents."""
    return when(cell.rlike(_NUMBER_PATTERN), cell.try_cast(decimal_type))


def truncated_integer(cell: Column) -> Column:
    """Parse a 32-bit integer, truncating toward zero: ``58.9`` gives 58 and ``1e3`` gives 1000."""
    return _parse_double(cell).try_cast("int")


def rounded_integer(cell: Column) -> Column:
    """Parse a 32-bit integer, rounding half away from zero."""
    return F.round(_parse_double(cell)).try_cast("int")


def whole_integer(cell: Column) -> Column:
    """Parse a 32-bit integer with no decimal point or exponent: ``04`` is valid, ``4.0`` is not."""
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("int"))


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Compute ``100 * numerator / denominator`` for two counts, rounded half up to two decimals.

    Rounding uses integer arithmetic, so a ratio of 1/32 gives 3.13 however large the counts are.
    """
    numerator = numerator.cast("decimal(20,0)")
    denominator = denominator.cast("decimal(20,0)")
    basis_points = call_function(
        "div", numerator * 20000 + denominator, denominator * 2
    )
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")
