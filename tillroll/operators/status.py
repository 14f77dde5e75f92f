"""Derive each order's status from its order lines, dispatch rows and ratings.

Each feed row becomes a status event, and events are merged using only sum, min and max. The
result is therefore independent of arrival order and batch boundaries.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillroll.operators.ratings import FIVE_STARS

# Lowest to highest precedence. An order takes the highest status among its events.
STATUS_PRECEDENCE = ["unknown", "waiting", "cancelled", "assigned", "picked_up"]


def build_status_events(
    lines: DataFrame, deliveries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Convert the rows of the three feeds to order status events. Supports streaming inputs."""
    dispatch_status = when(~col("ok_lenient"), "cancelled").when(
        col("picked_up"), "picked_up"
    )
    rating_cols = (
        when(FIVE_STARS.holds(), col(c)).alias(c) for c in ("rating", "rating_time")
    )
    events = [
        lines.selectExpr(
            "order_id", "'waiting' AS status", "1L AS pizzas", "order_time"
        ),
        deliveries.select(
            "order_id",
            dispatch_status.otherwise("assigned").alias("status"),
            "pickup_time",
        ),
        ratings.select("order_id", lit("unknown").alias("status"), *rating_cols),
    ]
    all_events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), events
    )
    return all_events.dropna(subset=["order_id"])


def merge_statuses(statuses: DataFrame) -> DataFrame:
    """Aggregate status events and previously merged results into one row per order."""
    latest_rating = F.max(struct("rating_time", "rating"))
    status_rank = F.max(array_position(lit(STATUS_PRECEDENCE), col("status"))).cast(
        "int"
    )
    return statuses.groupBy("order_id").agg(
        element_at(lit(STATUS_PRECEDENCE), status_rank).alias("status"),
        zeroifnull(F.sum("pizzas")).alias("pizzas"),
        F.min("order_time").alias("order_time"),
        F.min("pickup_time").alias("pickup_time"),
        latest_rating["rating"].alias("rating"),
        latest_rating["rating_time"].alias("rating_time"),
    )
