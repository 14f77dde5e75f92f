"""Analytical queries over the raw weekly sales table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import forecast
from tillroll.operators import sales
from tillroll.plans.feeds import Feeds

# Defaults for the before/after comparison date and the first Monday to forecast.
CHANGE_DATE = date(2020, 7, 1)
FORECAST_START = date(2020, 10, 5)


def reporting_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days of the week on which weekly sales are dated."""
    return sales.reporting_weekdays(Feeds(spark, data_dir).sales)


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week numbers with no sales in any year."""
    return sales.missing_weeks(Feeds(spark, data_dir).sales)


def transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total transactions per calendar year."""
    return sales.transactions_by_year(Feeds(spark, data_dir).sales)


def transactions_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total transactions per platform."""
    return sales.transactions_by_platform(Feeds(spark, data_dir).sales)


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per region and month of the year."""
    return sales.sales_by_region_month(Feeds(spark, data_dir).sales)


def platform_share(
    spark: SparkSession, data_dir: str, platforms: Sequence[str] = sales.MAIN_PLATFORMS
) -> DataFrame:
    """Return the percentage of monthly sales for each platform (the two main ones by default)."""
    return sales.platform_share(Feeds(spark, data_dir).sales, platforms)


def demographic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each demographic's percentage of annual sales."""
    return sales.demographic_share(Feeds(spark, data_dir).sales)


def top_segments(
    spark: SparkSession, data_dir: str, platform: str = "Retail", k: int = 5
) -> DataFrame:
    """Return a platform's top ``k`` age and demographic groups by sales."""
    return sales.top_segments(Feeds(spark, data_dir).sales, platform, k)


def average_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted and weighted average transaction size per year and platform."""
    return sales.average_transaction(Feeds(spark, data_dir).sales)


def sales_by_week_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals, with weeks numbered in seven-day blocks from 1 January."""
    return sales.sales_by_week_block(Feeds(spark, data_dir).sales)


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales year over year for each region and platform."""
    return sales.sales_year_over_year(Feeds(spark, data_dir).sales)


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year, region and platform, with subtotals and a grand total."""
    return sales.sales_subtotals(Feeds(spark, data_dir).sales)


def region_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weeks in which a region reported no sales but others did."""
    return sales.region_reporting_gaps(Feeds(spark, data_dir).sales)


def unusual_sales_weeks(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Find weekly sales outliers per region and platform, relative to the surrounding weeks."""
    return sales.unusual_sales_weeks(Feeds(spark, data_dir).sales, factor)


def sales_before_after(
    spark: SparkSession, data_dir: str, change: date = CHANGE_DATE, weeks: int = 12
) -> DataFrame:
    """Compare sales before and after a change date by region, platform and customer group."""
    return sales.sales_before_after(Feeds(spark, data_dir).sales, change, weeks)


def weekly_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual weekly sales per region and platform, starting at ``cutoff``."""
    return forecast.weekly_sales_forecast(Feeds(spark, data_dir).sales, cutoff)
