"""Browsing behaviour features shared by the web session models."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p, when

BROWSING_MEASURES = (
    "administrative",
    "administrative_duration",
    "informational",
    "informational_duration",
    "product_related",
    "product_related_duration",
    "bounce_rates",
    "exit_rates",
    "page_values",
)


def log_transform_measure(column: str) -> Column:
    """Apply ``ln(1 + x)`` to reduce skew. Negative and non-finite values become null."""
    value = col(column)
    return when((value >= 0) & (value < math.inf), log1p(value))
