"""Parse raw feeds into typed tables. No rows are dropped, and unparseable values become null."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, substring, weekofyear, when, year

from tillroll.functions.dates import parse_short_date, parse_timestamp, week_block
from tillroll.functions.numbers import rounded_ratio, lookup_value
from tillroll.functions.text import NULL_TEXT, is_missing, parse_measure, split_list

# The three definitions of "delivered", each naming a flag column from clean_deliveries.
DeliveryRule = Literal["ok_strict", "ok_lenient", "picked_up"]

# The last character of a segment code encodes the age band, and the first the demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"

WeekNumbering = Literal["iso", "blocks"]
_WEEK_NUMBERINGS = {"iso": weekofyear, "blocks": week_block}


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Parse the order feed's ``exclusions`` and ``extras`` into non-null arrays."""
    return customer_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        split_list(col("exclusions")).alias("exclusions"),
        split_list(col("extras")).alias("extras"),
        "order_time",
    )


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Parse the dispatch feed's pickup time, distance and duration, and add three non-null flags.

    * ``ok_strict``: the cancellation is null or empty.
    * ``ok_lenient``: the cancellation is null, empty or the string ``'null'``.
    * ``picked_up``: a pickup time is present, even if it cannot be parsed.
    """
    pickup_time = col("pickup_time")
    cancellation = col("cancellation")
    return runner_orders.select(
        "order_id",
        "runner_id",
        parse_timestamp(pickup_time).alias("pickup_time"),
        parse_measure(col("distance")).alias("distance_km"),
        parse_measure(col("duration")).alias("duration_min"),
        (cancellation.isNull() | (cancellation == "")).alias("ok_strict"),
        is_missing(cancellation).alias("ok_lenient"),
        (pickup_time.isNotNull() & (pickup_time != NULL_TEXT)).alias("picked_up"),
    )


def clean_weekly_sales(
    weekly_sales: DataFrame, weeks: WeekNumbering = "iso"
) -> DataFrame:
    """Add calendar columns, decoded segments and average transaction value to weekly sales.

    ``weeks`` selects ISO weeks or seven-day blocks from 1 January. Month and year always come
    from the calendar date, so 31 December 2018 is reported as ISO week 1 with year 2018.
    """
    week_date = col("week_date")
    segment = col("segment")
    return weekly_sales.withColumn("week_date", parse_short_date(week_date)).select(
        "week_date",
        _WEEK_NUMBERINGS[weeks](week_date).alias("week_number"),
        month(week_date).alias("month_number"),
        year(week_date).alias("calendar_year"),
        "region",
        "platform",
        when(segment == NULL_TEXT, UNKNOWN).otherwise(segment).alias("segment"),
        lookup_value(substring(segment, -1, 1), AGE_BANDS, UNKNOWN).alias("age_band"),
        lookup_value(substring(segment, 1, 1), DEMOGRAPHICS, UNKNOWN).alias(
            "demographic"
        ),
        "customer_type",
        "transactions",
        "sales",
        rounded_ratio(col("sales"), col("transactions")).alias("avg_transaction"),
    )
