"""Forecast weekly sales by region and platform."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    datediff,
    exp,
    floor,
    inline,
    lit,
    log,
    median,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.functions.numbers import clamp
from tillroll.operators.sales import SERIES, weekly_series

_YEAR_DAYS = 52 * 7
# Growth requires at least this many year-on-year comparisons and is capped at a factor of e a year.
_MIN_COMPARISONS = 8
_MAX_LOG_GROWTH = 1.0


def weekly_sales_forecast(
    sales: DataFrame, cutoff: date, season_weeks: int = 3
) -> DataFrame:
    """Return actual and forecast sales from ``cutoff`` (a Monday) for each series with history.

    A series' growth is its median year-on-year log change. The forecast is the growth-adjusted
    median of the historical weeks within ``season_weeks`` of the same time of year, falling back
    to all historical weeks if there are none. Medians are used because partially reported weeks
    would bias a mean downwards. A series has at most one row per calendar week, so its history
    can safely be collected into a single row.
    """
    day, actual = col("day"), col("actual_sales")
    weekly_sales = (
        weekly_series(sales)
        .withColumnRenamed("total_sales", "actual_sales")
        .withColumn("day", datediff("week_start", lit(cutoff)))
    )
    prior_year = (
        Window.partitionBy(*SERIES).orderBy(day).rangeBetween(-_YEAR_DAYS, -_YEAR_DAYS)
    )
    yoy_log_change = when(day < 0, log(actual) - log(F.max(actual).over(prior_year)))
    growth = clamp(median("change"), -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)
    series = (
        weekly_sales.withColumn("change", yoy_log_change)
        .groupBy(*SERIES)
        .agg(
            when(count("change") >= _MIN_COMPARISONS, growth)
            .otherwise(0)
            .alias("growth"),
            collect_list(when(day < 0, struct(day, actual))).alias("history"),
            collect_list(when(day >= 0, struct("week_start", day, actual))).alias(
                "ahead"
            ),
        )
        .filter(size("history") > 0)
    )

    def is_in_season(week: Column) -> Column:
        radius_days = 7 * season_weeks
        return pmod(week.day - day + radius_days, _YEAR_DAYS) <= 2 * radius_days

    def apply_growth(week: Column) -> Column:
        return week.actual_sales * exp(col("growth") * (day - week.day) / _YEAR_DAYS)

    reference_weeks = when(size("season") > 0, col("season")).otherwise(col("history"))
    return (
        series.select(*SERIES, "growth", "history", inline("ahead"))
        .withColumn("season", F.filter("history", is_in_season))
        .withColumn("estimates", sort_array(transform(reference_weeks, apply_growth)))
        .select(
            *SERIES,
            "week_start",
            actual,
            _median_of_sorted(col("estimates")).alias("forecast_sales")
        )
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted, non-empty array."""
    midpoint = (size(sorted_values) - 1) / 2
    return (sorted_values[floor(midpoint)] + sorted_values[ceil(midpoint)]) / 2
