"""Model preparation time as a function of order size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillroll.functions.dates import to_epoch_seconds
from tillroll.operators.orders import order_sizes


def prep_time_regression(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Regress the minutes from earliest order time to pickup on pizza count, by least squares.

    Each timestamped pickup is one observation. The coefficients are null if order size is constant;
    the correlation is null if either variable is. Spark's numerically stable moment aggregates do
    not support weights, so orders are grouped by pickup count and the few groups are then pooled.
    """
    by_pickup_count = _aggregate_order_waits(lines, deliveries).groupBy("pickups")
    group_moments = by_pickup_count.agg(
        F.sum("pickups").alias("n"),
        avg("pizzas").alias("x"),
        avg("mean_minutes").alias("y"),
        var_pop("pizzas").alias("xx"),
        covar_pop("pizzas", "mean_minutes").alias("xy"),
        (var_pop("mean_minutes") + avg("variance")).alias("yy"),
        F.min("shortest").alias("shortest"),
        F.max("longest").alias("longest"),
    )
    n, x, y, dx, dy = map(col, ("n", "x", "y", "dx", "dy"))

    def pooled_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    def mean_centre(value: Column) -> Column:
        all_groups = Window.partitionBy()
        return value - F.sum(n * value).over(all_groups) / F.sum(n).over(all_groups)

    x_variance = pooled_mean(col("xx") + dx * dx)
    y_variance = pooled_mean(col("yy") + dy * dy)
    y_varies = F.min("shortest") < F.max("longest")
    covariance = when(y_varies, pooled_mean(col("xy") + dx * dy))
    slope = try_divide(zeroifnull(covariance), x_variance)
    return group_moments.withColumns({"dx": mean_centre(x), "dy": mean_centre(y)}).agg(
        zeroifnull(F.sum(n)).alias("observations"),
        slope.alias("minutes_per_pizza"),
        (pooled_mean(y) - slope * pooled_mean(x)).alias("base_minutes"),
        try_divide(covariance, sqrt(x_variance * y_variance)).alias("correlation"),
    )


def _aggregate_order_waits(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate wait times for each order with an order time and at least one pickup time."""
    pickup_time = col("pickup_time")
    order_time = col("order_time")
    pickup_stats = (
        deliveries.withColumn("seconds", to_epoch_seconds(pickup_time))
        .groupBy("order_id")
        .agg(
            count(pickup_time).alias("pickups"),
            F.sum("seconds").alias("seconds"),
            (var_pop("seconds") / 60**2).alias("variance"),
            F.min(pickup_time).alias("first"),
            F.max(pickup_time).alias("last"),
        )
    )
    total_wait_seconds = col("seconds") - to_epoch_seconds(order_time) * col("pickups")
    return (
        pickup_stats.join(order_sizes(lines), "order_id")
        .filter((col("pickups") > 0) & order_time.isNotNull())
        .select(
            "pizzas",
            "pickups",
            (total_wait_seconds.cast("double") / (60 * col("pickups"))).alias(
                "mean_minutes"
            ),
            "variance",
            (col("first") - order_time).alias("shortest"),
            (col("last") - order_time).alias("longest"),
        )
    )
