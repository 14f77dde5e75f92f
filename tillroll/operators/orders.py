"""Pizza order and delivery counts by product, customer and time.

An order can have multiple lines and multiple dispatch rows, and each line counts once per
qualifying dispatch row. To avoid a many-to-many join, both feeds are pre-aggregated per order and
their counts are multiplied.
"""

from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    size,
    weekday,
    when,
    window,
    zeroifnull,
)

from tillroll.functions.dates import weekday_name
from tillroll.operators.cleansing import DeliveryRule
from tillroll.operators.relational import Join, skew_join


def is_customised() -> Column:
    """Return a predicate that is true for lines with any exclusion or extra."""
    return size("exclusions") + size("extras") > 0


def order_sizes(lines: DataFrame) -> DataFrame:
    """Return the number of ``pizzas`` and the earliest ``order_time`` for each order."""
    return lines.groupBy("order_id").agg(
        count("*").alias("pizzas"), F.min("order_time").alias("order_time")
    )


def join_line_counts_to_dispatch(
    lines: DataFrame, deliveries: DataFrame, *by: str | Column, join: Join = skew_join
) -> DataFrame:
    """Count lines per order and ``by`` columns, then left join each order's dispatch summary.

    ``lines`` counts all lines, ``changed`` those with any customisation, and ``fully_changed``
    those with both exclusions and extras. ``n_extras`` is the total number of extras.

    The summary contains a dispatch row count for each delivery rule (named after the rule),
    ``picked_up_km``, and the count (``measured``) and total distance (``km``) of all trips with a
    distance. These columns are null for orders that were never dispatched.

    A finer-grained ``by`` produces the same reports, so a job can materialise this table once and
    derive all of them from it.
    """
    is_fully_customised = (size("exclusions") > 0) & (size("extras") > 0)
    line_counts = lines.groupBy("order_id", *by).agg(
        count("*").alias("lines"),
        count_if(is_customised()).alias("changed"),
        count_if(is_fully_customised).alias("fully_changed"),
        F.sum(size("extras")).alias("n_extras"),
    )
    dispatch_summary = deliveries.groupBy("order_id").agg(
        *(count_if(rule).alias(rule) for rule in get_args(DeliveryRule)),
        F.sum(when(col("picked_up"), col("distance_km"))).alias("picked_up_km"),
        count("distance_km").alias("measured"),
        F.sum("distance_km").alias("km"),
    )
    return join(line_counts, dispatch_summary, "order_id", how="left")


def items_ordered(lines: DataFrame) -> DataFrame:
    """Count pizzas ordered, regardless of delivery status."""
    return lines.agg(count("*").alias("total_pizzas_ordered"))


def distinct_orders(lines: DataFrame) -> DataFrame:
    """Return the exact count of distinct orders."""
    return lines.agg(count_distinct("order_id").alias("unique_customer_orders"))


def largest_order(lines: DataFrame) -> DataFrame:
    """Return the maximum number of pizzas in an order, regardless of delivery status."""
    return get_max_order_size(order_sizes(lines))


def get_max_order_size(orders: DataFrame) -> DataFrame:
    """Return the maximum ``pizzas`` value from a DataFrame with one row per order."""
    return orders.agg(F.max("pizzas").alias("max_pizzas_in_order"))


def largest_delivered_order(
    lines: DataFrame, deliveries: DataFrame, rule: DeliveryRule = "picked_up"
) -> DataFrame:
    """Return the maximum number of pizzas in a delivered order, deduplicating its dispatch rows."""
    delivered_order_ids = deliveries.filter(col(rule)).select("order_id").distinct()
    return get_max_order_size(order_sizes(lines).join(delivered_order_ids, "order_id"))


def delivered_by_product(
    lines: DataFrame,
    deliveries: DataFrame,
    pizza_names: DataFrame,
    rule: DeliveryRule = "ok_strict",
) -> DataFrame:
    """Count delivered pizzas for each known pizza ID."""
    return sum_by_product(
        join_line_counts_to_dispatch(lines, deliveries, "pizza_id"), pizza_names, rule
    )


def sum_by_product(
    line_counts: DataFrame, pizza_names: DataFrame, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Compute :func:`delivered_by_product` from :func:`join_line_counts_to_dispatch` output.

    The grouping columns of ``line_counts`` must include ``pizza_id``.
    """
    return (
        line_counts.filter(col(rule) > 0)
        .groupBy("pizza_id")
        .agg(F.sum(col("lines") * col(rule)).alias("pizzas_delivered"))
        .join(pizza_names, "pizza_id")
        .select("pizza_id", "pizza_name", "pizzas_delivered")
    )


def customer_product_mix(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Count pizzas ordered per customer and pizza name, regardless of delivery status."""
    named_lines = lines.join(pizza_names, "pizza_id")
    return named_lines.groupBy("customer_id", "pizza_name").agg(
        count("*").alias("pizzas_ordered")
    )


def customisation_counts(
    lines: DataFrame, deliveries: DataFrame, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Count each customer's delivered pizzas with and without customisations."""
    return sum_customisations(
        join_line_counts_to_dispatch(lines, deliveries, "customer_id"), rule
    )


def sum_customisations(
    line_counts: DataFrame, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Compute :func:`customisation_counts` from :func:`join_line_counts_to_dispatch` output.

    The grouping columns of ``line_counts`` must include ``customer_id``.
    """
    customised_count = col("changed")
    dispatch_count = col(rule)
    return (
        line_counts.filter(dispatch_count > 0)
        .groupBy("customer_id")
        .agg(
            F.sum(customised_count * dispatch_count).alias("pizzas_with_changes"),
            F.sum((col("lines") - customised_count) * dispatch_count).alias(
                "pizzas_without_changes"
            ),
        )
    )


def fully_customised_count(
    lines: DataFrame, deliveries: DataFrame, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Count delivered pizzas with both an exclusion and an extra."""
    return sum_fully_customised(
        join_line_counts_to_dispatch(lines.filter(is_customised()), deliveries), rule
    )


def sum_fully_customised(
    line_counts: DataFrame, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Compute :func:`fully_customised_count` from :func:`join_line_counts_to_dispatch` output."""
    pizza_count = zeroifnull(F.sum(col("fully_changed") * col(rule)))
    return line_counts.agg(pizza_count.alias("pizzas_with_both_changes"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Count pizzas ordered per hour of the day across all dates."""
    return (
        lines.groupBy(hour("order_time").alias("order_hour"))
        .agg(count("*").alias("pizzas_ordered"))
        .orderBy(asc_nulls_last("order_hour"))
    )


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Count pizzas ordered per day of the week, sorted alphabetically by day name."""
    return (
        lines.groupBy(weekday("order_time").alias("weekday"))
        .agg(count("*").alias("pizzas_ordered"))
        .select(weekday_name(col("weekday")).alias("order_day"), "pizzas_ordered")
        .orderBy(asc_nulls_last("order_day"))
    )


def hourly_order_volume(lines: DataFrame) -> DataFrame:
    """Count ordered and customised pizzas per one-hour tumbling window. Accepts streaming input."""
    return (
        lines.groupBy(window("order_time", "1 hour"))
        .agg(
            count("*").alias("pizzas_ordered"),
            count_if(is_customised()).alias("pizzas_with_changes"),
        )
        .select(
            col("window.start").alias("hour_start"),
            "pizzas_ordered",
            "pizzas_with_changes",
        )
    )
