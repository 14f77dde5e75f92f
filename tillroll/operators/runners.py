"""Runner (courier) performance metrics: wait times, distances, speeds and success rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    lag,
    lpad,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.dates import to_epoch_seconds, month_start, week_block
from tillroll.functions.numbers import percentage, rounded_ratio, speed_per_hour
from tillroll.functions.text import MEASURE_TYPE
from tillroll.operators.cleansing import DeliveryRule
from tillroll.operators.orders import join_line_counts_to_dispatch
from tillroll.operators.pricing import STANDARD_TARIFF, Tariff
from tillroll.operators.ratings import FIVE_STARS
from tillroll.operators.relational import Join, select_with_pushdown_barrier, skew_join


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Count sign-ups per seven-day block of the year (``'01'`` to ``'53'``) across all years."""
    week_label = lpad(week_block(col("registration_date")).cast("string"), 2, "0")
    return (
        runners.groupBy(week_label.alias("week_start"))
        .agg(F.count("runner_id").alias("total_runners"))
        .orderBy(asc_nulls_last("week_start"))
    )


def deliveries_by_runner(deliveries: DataFrame) -> DataFrame:
    """Count successful dispatch rows per runner under the strict and lenient rules."""
    return (
        deliveries.filter("ok_lenient")
        .groupBy("runner_id")
        .agg(
            count_if("ok_strict").alias("successful_orders"),
            F.count("*").alias("successful_orders_lenient"),
        )
    )


def runner_success_rate(
    deliveries: DataFrame, rule: DeliveryRule = "ok_lenient"
) -> DataFrame:
    """Return the percentage of each runner's assignments that succeeded."""
    rate = percentage(count_if(rule), F.count("*"), precision=5)
    return deliveries.groupBy("runner_id").agg(rate.alias("success_percentage"))


def aggregate_pickup_waits(
    lines: DataFrame, deliveries: DataFrame, join: Join = skew_join
) -> DataFrame:
    """Count and sum order-to-pickup wait times per runner and ``pizza_count``.

    Waits are measured at three grains: line and dispatch row (``pizza``), distinct order time and
    dispatch row (``trip``), and distinct order time and pickup time (``time``). ``pizza_count`` is
    the number of non-null pizza IDs at that order time multiplied by the dispatch rows at that
    pickup time. Order times with the same number of pizzas are aggregated before the join to
    pickups, which avoids a Cartesian product for an order with many of both.
    """
    order_epoch = to_epoch_seconds(col("order_time"))
    pickup_epoch = to_epoch_seconds(col("pickup_time"))
    orders = (
        lines.groupBy("order_id", "order_time")
        .agg(
            F.count("pizza_id").alias("order_size"),
            F.count("order_time").alias("pizzas"),
        )
        .groupBy("order_id", "order_size")
        .agg(
            F.sum("pizzas").alias("pizzas"),
            F.sum(order_epoch * col("pizzas")).alias("pizzas_ordered_at"),
            F.count("order_time").alias("times"),
            F.sum(order_epoch).alias("times_ordered_at"),
        )
    )
    pickup_window = Window.partitionBy("order_id", "pickup_time").orderBy("runner_id")
    unbounded_window = pickup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pickups = (
        deliveries.filter("picked_up")
        .groupBy("order_id", "pickup_time", "runner_id")
        .agg(F.count("*").alias("rows"))
        .withColumn("pickup_size", F.sum("rows").over(unbounded_window))
        .withColumn("first", (row_number().over(pickup_window) == 1).cast("int"))
    )

    def build_wait_aggs(
        grain: str, count_col: str, weight_col: str
    ) -> tuple[Column, Column]:
        count = col(count_col)
        weight = when(pickup_epoch.isNotNull(), col(weight_col))
        seconds = (pickup_epoch * count - col(f"{count_col}_ordered_at")) * weight
        return F.sum(count * weight).alias(f"{grain}_waits"), F.sum(seconds).alias(
            f"{grain}_seconds"
        )

    return (
        join(pickups, orders, "order_id")
        .groupBy(
            "runner_id", (col("order_size") * col("pickup_size")).alias("pizza_count")
        )
        .agg(
            *build_wait_aggs("pizza", "pizzas", "rows"),
            *build_wait_aggs("trip", "times", "rows"),
            *build_wait_aggs("time", "times", "first"),
        )
    )


def pickup_latency(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each runner's mean minutes from order to pickup, per pizza and per trip.

    In the per-trip mean, a pickup counts once for each distinct ``order_time`` of its order.
    """
    return average_waits_by_runner(aggregate_pickup_waits(lines, deliveries))


def average_waits_by_runner(waits: DataFrame) -> DataFrame:
    """Derive :func:`pickup_latency` from the output of :func:`aggregate_pickup_waits`."""
    return waits.groupBy("runner_id").agg(
        _mean_minutes("pizza").alias("avg_pickup_time"),
        _mean_minutes("trip").alias("avg_pickup_time_per_trip"),
    )


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the mean minutes from order to pickup for each pizza count.

    Each distinct (order time, pickup time) pair of an order counts once. Its size is the number
    of lines at that order time multiplied by the dispatch rows at that pickup time.
    """
    return average_waits_by_order_size(aggregate_pickup_waits(lines, deliveries))


def average_waits_by_order_size(waits: DataFrame) -> DataFrame:
    """Derive :func:`prep_time_by_order_size` from the output of :func:`aggregate_pickup_waits`."""
    avg_prep_time = _mean_minutes("time").alias("avg_prep_time_minutes")
    return waits.groupBy("pizza_count").agg(avg_prep_time).orderBy("pizza_count")


def _mean_minutes(grain: str) -> Column:
    return try_divide(
        F.sum(f"{grain}_seconds").cast("double"), 60 * F.sum(f"{grain}_waits")
    )


def customer_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each customer's mean delivery distance, per pizza and per trip."""
    return average_distance_by_customer(
        join_line_counts_to_dispatch(lines, deliveries, "customer_id")
    )


def average_distance_by_customer(dispatched_lines: DataFrame) -> DataFrame:
    """Derive :func:`customer_distance` from dispatched line counts by ``customer_id`` only."""
    pizzas = col("lines")
    trips = col("measured")
    km = col("km")
    return (
        dispatched_lines.filter(trips > 0)
        .groupBy("customer_id")
        .agg(
            rounded_ratio(F.sum(km * pizzas), F.sum(trips * pizzas), 18).alias(
                "avg_distance_km"
            ),
            rounded_ratio(F.sum(km), F.sum(trips), 18).alias(
                "avg_distance_km_per_trip"
            ),
        )
    )


def duration_spread(deliveries: DataFrame) -> DataFrame:
    """Return the difference in minutes between the longest and shortest rides."""
    spread = F.max("duration_min") - F.min("duration_min")
    return deliveries.agg(spread.cast(MEASURE_TYPE).alias("delivery_time_difference"))


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Return the speed of each ride with a distance and duration; null if the duration is zero."""
    speed = speed_per_hour(col("distance_km"), col("duration_min"))
    rides = select_with_pushdown_barrier(
        deliveries, "runner_id", "order_id", "distance_km", "duration_min"
    )
    measured_rides = rides.dropna(subset=["distance_km", "duration_min"])
    return measured_rides.select(
        "runner_id", "order_id", speed.alias("speed_km_per_hour")
    )


def runner_speed_trend(deliveries: DataFrame) -> DataFrame:
    """Return each runner's monthly speed and the change from their previous active month."""
    runner_window = Window.partitionBy("runner_id").orderBy("pickup_month")
    speed = col("speed_km_per_hour")
    return (
        select_with_pushdown_barrier(
            deliveries, "runner_id", "pickup_time", "distance_km", "duration_min"
        )
        .dropna()
        .filter(col("duration_min") > 0)
        .groupBy("runner_id", month_start(col("pickup_time")).alias("pickup_month"))
        .agg(
            F.count("*").alias("trips"),
            speed_per_hour(F.sum("distance_km"), F.sum("duration_min")).alias(
                "speed_km_per_hour"
            ),
        )
        .withColumn(
            "speed_change",
            (speed - lag(speed).over(runner_window)).cast("decimal(18,2)"),
        )
    )


def runner_scorecard(
    runners: DataFrame,
    deliveries: DataFrame,
    ratings: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return workload, distance, pay and mean rating per registered runner, including idle ones.

    A rating counts once for every runner who picked up its order.
    """
    workload = deliveries.groupBy("runner_id").agg(
        F.count("*").alias("assignments"),
        count_if("ok_lenient").alias("successful"),
        count_if("picked_up").alias("trips"),
        F.sum(when(col("picked_up"), col("distance_km"))).alias("total_km"),
    )
    order_ratings = (
        ratings.filter(FIVE_STARS.holds())
        .groupBy("order_id")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )
    order_runners = (
        deliveries.filter("picked_up").select("order_id", "runner_id").distinct()
    )
    runner_ratings = (
        skew_join(order_runners, order_ratings, "order_id")
        .groupBy("runner_id")
        .agg(F.sum("ratings").alias("ratings"), F.sum("stars").alias("stars"))
    )
    total_km = zeroifnull("total_km").cast("decimal(22,3)")
    return (
        runners.join(workload, "runner_id", "left")
        .join(runner_ratings, "runner_id", "left")
        .select(
            "runner_id",
            *(
                zeroifnull(name).alias(name)
                for name in ("assignments", "successful", "trips")
            ),
            total_km.alias("total_km"),
            tariff.pay(total_km).alias("pay"),
            zeroifnull("ratings").alias("ratings"),
            rounded_ratio(col("stars"), col("ratings"), precision=3).alias(
                "avg_rating"
            ),
        )
    )
