"""Forecast monthly units per category using a linear trend with one intercept per season.

All categories share one calendar, so least squares has a closed form: the slope is computed from
month indexes centered within each season, and a season's level is its mean count. Months without
sales contribute zero to both sums, so a single aggregation fits all categories.
"""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, sequence, when

from tallyhouse.functions.dates import SEASONS, month_index, month_start, season_number
from tallyhouse.functions.numbers import total
from tallyhouse.functions.times import calendar_date
from tallyhouse.operators.frames import create_literal_df
from tallyhouse.reports.categories import compute_category_totals
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables
from tallyhouse.warehouse.views import get_sales_lines

MIN_HISTORY_MONTHS = 12
# Forecasts below this threshold are negative or rounding noise, and are reported as 0.
MIN_FORECAST = 1e-6


def _get_season_index(month: int) -> int:
    """Convert a month index to a season index, where 0 is winter."""
    return (month + 1) % 12 // 3


def forecast_demand(
    lines: DataFrame, products: DataFrame, horizon: int = 6
) -> DataFrame:
    """Forecast order line counts per category for the ``horizon`` months after the last sale."""
    monthly_counts = materialize(
        compute_category_totals(
            lines, products, month=month_index(calendar_date("ordered_at"))
        )
    )
    first_month, last_month = monthly_counts.agg(F.min("month"), F.max("month")).first()
    history = range(0) if first_month is None else range(first_month, last_month + 1)
    if len(history) < MIN_HISTORY_MONTHS:
        schema = "category string, forecast_month date, forecast_lines double"
        return create_literal_df(lines.sparkSession, [], schema)

    seasons = range(len(SEASONS))
    months_by_season = [
        [month for month in history if _get_season_index(month) == index]
        for index in seasons
    ]
    mean_months = [fmean(months) for months in months_by_season]
    sum_of_squares = sum(
        (month - mean_months[_get_season_index(month)]) ** 2 for month in history
    )

    season = season_number(col("month") % 12 + 1) - 1
    line_count = col("line_count")
    centered_month = col("month") - get(lit(mean_months), season)
    levels = [
        total(when(season == index, line_count)) / len(months_by_season[index])
        for index in seasons
    ]
    coefficients = monthly_counts.groupBy("category").agg(
        (F.sum(centered_month * line_count) / sum_of_squares).alias("slope"),
        array(*levels).alias("levels"),
    )
    forecast = get("levels", season) + col("slope") * centered_month
    forecast_months = explode(sequence(lit(last_month + 1), lit(last_month + horizon)))
    return coefficients.withColumn("month", forecast_months).select(
        "category",
        month_start(col("month")).alias("forecast_month"),
        when(forecast >= MIN_FORECAST, forecast).otherwise(0.0).alias("forecast_lines"),
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's units for the next six months. Requires a year of history."""
    tables = Tables(spark, data_dir)
    return forecast_demand(
        get_sales_lines(tables.items, tables.orders), tables.products
    )
