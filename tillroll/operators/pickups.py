"""Time-based pickup analysis: order line matching, shift sessionization and ride concurrency."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    make_dt_interval,
    stack,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.dates import minutes_between, time_bucket
from tillroll.operators.relational import select_with_pushdown_barrier

MAX_WAIT_MINUTES = 120
MAX_BREAK_MINUTES = 120
SHIFT_KEY = ("shift_start", "runner_id")
_KM_TYPE = "decimal(22,3)"


def match_pickups(
    lines: DataFrame, deliveries: DataFrame, max_wait_minutes: int = MAX_WAIT_MINUTES
) -> DataFrame:
    """Join each line to its order's pickups up to ``max_wait_minutes`` later, with the wait time.

    The join key is the order ID plus a time bucket, so a line of a long-running order is compared
    only with pickups in the same bucket or the next one.
    """
    order_time = col("order_time")
    pickup_time = col("pickup_time")
    bucketed_lines = lines.select(
        "order_id",
        "pizza_id",
        order_time,
        time_bucket(order_time, max_wait_minutes).alias("slot"),
    )
    bucketed_pickups = deliveries.select(
        "order_id",
        "runner_id",
        pickup_time,
        time_bucket(pickup_time, max_wait_minutes).alias("slot"),
    ).withColumn("slot", explode(array(col("slot") - 1, "slot")))
    return (
        bucketed_lines.join(bucketed_pickups, ["order_id", "slot"])
        .filter(
            pickup_time.between(
                order_time, order_time + timedelta(minutes=max_wait_minutes)
            )
        )
        .select(
            "order_id",
            "pizza_id",
            "runner_id",
            order_time,
            pickup_time,
            minutes_between(order_time, pickup_time).alias("wait_minutes"),
        )
    )


def peak_rides_in_progress(deliveries: DataFrame) -> DataFrame:
    """Return the peak number of concurrent rides per pickup date and when it was first reached.

    Concurrency is measured at each pickup and indicates how many runners a day needs. A ride runs
    from its pickup for its duration, rounded up to whole seconds. To avoid a self-join, start and
    end events are aggregated per second and accumulated within each day, offset by the rides
    still in progress from earlier days.
    """
    start = col("pickup_time")
    pickup_date = col("pickup_date")
    delta = col("change")
    end = start + make_dt_interval(secs=ceil(col("duration_min") * 60))
    rides = select_with_pushdown_barrier(deliveries, start, end.alias("end")).filter(
        col("end") > start
    )
    deltas_by_second = (
        rides.select(
            stack(lit(2), start, lit(1), "end", lit(-1)).alias("moment", "change")
        )
        .groupBy("moment")
        .agg(F.sum(delta).alias("change"), count_if(delta > 0).alias("starts"))
    )
    daily_running_total = F.sum(delta).over(
        Window.partitionBy(pickup_date).orderBy("moment")
    )
    peak_sort_key = struct((-col("rise")).alias("fall"), "moment")
    # This unpartitioned window is safe: its input has one row per calendar day.
    carried_over = F.sum(delta).over(Window.orderBy(pickup_date)) - delta
    return (
        deltas_by_second.withColumn("pickup_date", col("moment").cast("date"))
        .withColumn("rise", daily_running_total)
        .groupBy(pickup_date)
        .agg(
            F.sum("starts").alias("rides"),
            F.sum(delta).alias("change"),
            F.min(when(col("starts") > 0, peak_sort_key)).alias("peak"),
        )
        .withColumn("peak_rides", carried_over - col("peak.fall"))
        .filter(col("rides") > 0)
        .select(
            pickup_date, "rides", "peak_rides", col("peak.moment").alias("peak_time")
        )
    )


def build_partial_shifts(
    deliveries: DataFrame, break_minutes: int = MAX_BREAK_MINUTES
) -> DataFrame:
    """Aggregate timestamped pickups into partial shifts per runner and ``break_minutes`` bucket.

    The output has the shift schema. Pickups in one bucket are too close to be separated by a
    break, so they belong to the same shift. Even an account shared by a fleet produces only a few
    partial shifts per day.
    """
    return (
        deliveries.dropna(subset=["runner_id", "pickup_time"])
        .groupBy(
            "runner_id", time_bucket(col("pickup_time"), break_minutes).alias("slot")
        )
        .agg(
            F.min("pickup_time").alias("shift_start"),
            F.max("pickup_time").alias("shift_end"),
            count("*").alias("pickups"),
            zeroifnull(F.sum("distance_km")).cast(_KM_TYPE).alias("total_km"),
        )
        .drop("slot")
    )


def build_nearby_shift_filter(
    partial_shifts: DataFrame, break_minutes: int = MAX_BREAK_MINUTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters shifts to those that could merge with ``partial_shifts``.

    The overall time range is collected eagerly so it can be pushed down to the shifts scan.
    """
    max_gap = timedelta(minutes=break_minutes)
    start = col("shift_start")
    end = col("shift_end")
    merge_ranges = partial_shifts.select("runner_id", start - max_gap, end + max_gap)
    merge_ranges = merge_ranges.toDF("runner", "earliest", "latest")
    bounds = merge_ranges.selectExpr(
        "string(min(earliest))", "string(max(latest))"
    ).first()
    earliest, latest = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    in_range = (end >= earliest) & (start <= latest)
    overlaps = expr(
        "runner_id = runner AND shift_end >= earliest AND shift_start <= latest"
    )
    return lambda shifts: shifts.filter(in_range).join(
        merge_ranges, overlaps, "left_semi"
    )


def compute_shift_upserts(
    shifts: DataFrame, partial_shifts: DataFrame, break_minutes: int = MAX_BREAK_MINUTES
) -> DataFrame:
    """Return the upserts that merge new ``partial_shifts`` into the existing ``shifts``.

    ``shifts`` can be the full table or just the nearby shifts. A gap longer than ``break_minutes``
    ends a shift. A late-arriving partial shift can start a shift, extend one at either end or
    merge several. An existing shift whose start time changes is flagged as ``superseded``.
    """
    max_gap = timedelta(minutes=break_minutes)
    start = col("shift_start")
    end = col("shift_end")
    starts_shift = col("opens")
    is_new = col("new")
    existing_shifts = shifts.withColumn("new", lit(False))
    runner_window = Window.partitionBy("runner_id").orderBy(start, is_new)
    max_prior_end = F.max(end).over(
        runner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    shift_window = Window.partitionBy("runner_id", "opened")
    return (
        existing_shifts.unionByName(partial_shifts.withColumn("new", lit(True)))
        .withColumn("opens", coalesce(start > max_prior_end + max_gap, lit(True)))
        .withColumn("opened", F.max(when(starts_shift, start)).over(runner_window))
        .withColumns(
            {
                "shift_end": F.max(end).over(shift_window),
                "pickups": F.sum("pickups").over(shift_window),
                "total_km": F.sum("total_km").over(shift_window).cast(_KM_TYPE),
                "changed": F.max(is_new).over(shift_window),
                "superseded": ~is_new & (start != col("opened")),
            }
        )
        .filter(col("changed") & (starts_shift | col("superseded")))
        .select(*shifts.columns, "superseded")
    )
