"""Data quality checks for delivery feed rows that reports would drop, misread or double-count.

The ``find_invalid_*`` operators take a raw feed and return its invalid rows unchanged, with the
names of the violated rules in ``broken_rules``.
"""

from functools import reduce
from typing import get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    count,
    count_if,
    lit,
    size,
    when,
    zeroifnull,
)

from tillroll.functions.dates import parse_timestamp
from tillroll.functions.text import NULL_TEXT, split_list
from tillroll.operators.cleansing import DeliveryRule
from tillroll.operators.ingredients import add_topping_entry
from tillroll.operators.lookups import ArrayMapper
from tillroll.operators.orders import order_sizes
from tillroll.operators.ratings import FIVE_STARS
from tillroll.operators.relational import skew_join

RULES = (
    "unknown_pizza",
    "unknown_topping",
    "not_dispatched",
    "no_lines",
    "repeated_order",
    "unknown_runner",
    "unreadable_pickup",
    "pickup_before_order",
    "rating_out_of_range",
)


def find_mismatched_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return orders that are inconsistent between the two feeds, with aggregates from each.

    The result is normally small, so the feeds can be joined against it without a shuffle.
    """
    dispatch_stats = deliveries.groupBy("order_id").agg(
        count("*").alias("dispatches"), F.min("pickup_time").alias("first_pickup")
    )
    order_stats = order_sizes(lines).withColumnRenamed("order_time", "first_ordered")
    return (
        order_stats.join(dispatch_stats, "order_id", "full")
        .fillna(0, ["pizzas", "dispatches"])
        .filter(
            (col("pizzas") == 0)
            | (col("dispatches") != 1)
            | (col("first_pickup") < col("first_ordered"))
        )
    )


def find_invalid_lines(
    customer_orders: DataFrame,
    mismatches: DataFrame,
    pizza_names: DataFrame,
    toppings: DataFrame,
) -> DataFrame:
    """Return order lines with an unknown pizza or topping, or whose order was never dispatched."""
    listed_toppings = concat(split_list(col("exclusions")), split_list(col("extras")))
    df = customer_orders.withColumn("listed", listed_toppings).withColumn(
        "known", col("listed")
    )
    topping_mapper = ArrayMapper(add_topping_entry(toppings).select("entry", "entry"))
    df = topping_mapper.translate(df, "known")
    df = df.join(
        pizza_names.select("pizza_id", lit(True).alias("named")), "pizza_id", "left"
    )
    return _find_violations(
        skew_join(df, mismatches, "order_id", how="left"),
        customer_orders.columns,
        unknown_pizza=col("named").isNull(),
        unknown_topping=size("known") < size("listed"),
        not_dispatched=col("dispatches") == 0,
    )


def find_invalid_dispatches(
    runner_orders: DataFrame, mismatches: DataFrame, runners: DataFrame
) -> DataFrame:
    """Return orphaned or duplicate dispatch rows, and those with a bad runner or pickup time."""
    registered_runners = runners.select("runner_id", lit(True).alias("registered"))
    df = runner_orders.join(registered_runners, "runner_id", "left")
    parsed_pickup = parse_timestamp(col("pickup_time"))
    return _find_violations(
        skew_join(df, mismatches, "order_id", how="left"),
        runner_orders.columns,
        no_lines=col("pizzas") == 0,
        repeated_order=col("dispatches") > 1,
        unknown_runner=col("registered").isNull(),
        unreadable_pickup=(col("pickup_time") != NULL_TEXT) & parsed_pickup.isNull(),
        pickup_before_order=col("first_ordered") > parsed_pickup,
    )


def find_invalid_ratings(rating_feed: DataFrame) -> DataFrame:
    """Return ratings that are out of range."""
    return _find_violations(
        rating_feed, rating_feed.columns, rating_out_of_range=FIVE_STARS.broken()
    )


def count_rule_violations(*invalid_dfs: DataFrame) -> DataFrame:
    """Count the rows that violate each rule. Rules with no violations get 0."""
    violations = reduce(
        DataFrame.unionByName, (df.select("broken_rules") for df in invalid_dfs)
    )
    counts = (
        count_if(array_contains("broken_rules", rule)).alias(rule) for rule in RULES
    )
    return violations.agg(*counts).unpivot([], list(RULES), "rule_name", "bad_rows")


def delivery_status_reconciliation(
    lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count dispatch rows, orders and pizzas per combination of the three delivery status flags.

    An order whose dispatch rows have different flags is counted under each of its combinations.
    """
    flags = get_args(DeliveryRule)
    return (
        deliveries.groupBy("order_id", *flags)
        .agg(count("*").alias("dispatches"))
        .join(order_sizes(lines), "order_id", "left")
        .groupBy(*flags)
        .agg(
            F.sum("dispatches").alias("dispatch_rows"),
            count("*").alias("order_count"),
            zeroifnull(F.sum("pizzas")).alias("pizza_count"),
        )
    )


def _find_violations(df: DataFrame, columns: list[str], **rules: Column) -> DataFrame:
    rule_names = array_compact(
        array(*(when(violated, name) for name, violated in rules.items()))
    )
    has_violation = reduce(lambda acc, violated: acc | violated, rules.values())
    return df.filter(has_violation).select(*columns, rule_names.alias("broken_rules"))
