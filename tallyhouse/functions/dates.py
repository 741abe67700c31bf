"""Calendar labels and date key expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    dayofweek,
    element_at,
    lit,
    make_date,
    year,
)

# Labels in calendar order. Winter is December to February and the week starts on Sunday.
SEASONS = ("Winter", "Spring", "Summer", "Fall")
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def label_at(labels: Sequence[str], index: Column) -> Column:
    """Return the label at a 1-based index."""
    return element_at(lit(list(labels)), index)


def season_number(month: Column) -> Column:
    """Return a month's season number, from 1 (winter) to 4 (fall)."""
    return (month % 12 / 3).cast("int") + 1


def season(month: Column) -> Column:
    """Return the season name for a month number. Null or unmatched months default to Fall."""
    return coalesce(label_at(SEASONS, season_number(month)), lit(SEASONS[-1]))


def month_name(month: Column) -> Column:
    """Return the full English name for a month number."""
    return label_at(MONTHS, month)


def day_of_week(date_col: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def date_key(date_col: Column) -> Column:
    """Return the date dimension key as a YYYYMMDD integer."""
    return year(date_col) * 10000 + F.month(date_col) * 100 + dayofmonth(date_col)


def month_index(date_col: Column) -> Column:
    """Return months since January of year 0, so month differences are a simple subtraction."""
    return year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return make_date((index / 12).cast("int"), index % 12 + 1, lit(1))
