"""Parsing for the two feed timestamp formats, and timestamp arithmetic.

Orders use US timestamps (``1/2/2024 3:04``); feedback and pickup deadlines use ISO timestamps
(``2024-01-02 03:04:05``). Neither has a time zone, so this module uses ``timestamp_ntz`` throughout
and avoids Spark functions that implicitly convert through the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, unix_date, when

US_TIMESTAMP_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
MINUTES_PER_DAY = 24 * 60

# The second alternative is a catch-all for invalid input, so one pass validates and reformats.
_US_PARTS_PATTERN = (
    r"(?s)^(?:(0?\d|1[0-2])/(\d\d?)/(?!0000)(\d{4}) ((?:[01]?\d|2[0-3]):[0-5]\d)\z|.*)"
)


def parse_us_timestamp(col_name: str) -> Column:
    """Parse US timestamps, returning null for other formats or an invalid date or time."""
    return regexp_replace(col_name, _US_PARTS_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )


def parse_iso_timestamp(col_name: str) -> Column:
    """Parse ISO timestamps, returning null for other formats or an invalid date or time."""
    value = col(col_name)
    is_well_formed = value.rlike(ISO_TIMESTAMP_PATTERN) & ~value.startswith("0000")
    return when(is_well_formed, value.try_cast("timestamp_ntz"))


def us_timestamp_error(col_name: str) -> Column:
    """Return the US parse error (``missing``, ``impossible``, ``bad_shape``), or null if valid."""
    return _parse_error_reason(
        col(col_name), parse_us_timestamp(col_name), US_TIMESTAMP_PATTERN
    )


def iso_timestamp_error(col_name: str) -> Column:
    """Return the ISO parse error (``missing``, ``impossible``, ``bad_shape``), or null if valid."""
    return _parse_error_reason(
        col(col_name), parse_iso_timestamp(col_name), ISO_TIMESTAMP_PATTERN
    )


def _parse_error_reason(value: Column, parsed: Column, pattern: str) -> Column:
    reason = (
        when(value.isNull() | (value == ""), "missing")
        .when(value.rlike(pattern), "impossible")
        .otherwise("bad_shape")
    )
    return when(parsed.isNull(), reason)


def epoch_seconds(col_name: str) -> Column:
    """Return seconds since the Unix epoch, treating every day as 24 hours (no DST)."""
    return (col(col_name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def epoch_minutes(col_name: str) -> Column:
    """Return minutes since the Unix epoch for minute-precision timestamps."""
    return (epoch_seconds(col_name) / 60).cast("bigint")


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes between two timestamp columns; negative if ``end`` is earlier."""
    return epoch_minutes(end) - epoch_minutes(start)


def calendar_date(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def epoch_days(col_name: str) -> Column:
    """Return the date of a timestamp column as days since the Unix epoch."""
    return unix_date(calendar_date(col_name))
