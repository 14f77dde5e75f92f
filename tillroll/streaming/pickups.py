"""Streaming jobs over the dispatch feed: pickup wait times and runner shifts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, unix_date

from tillroll.operators.cleansing import clean_deliveries
from tillroll.operators.pickups import (
    MAX_WAIT_MINUTES,
    SHIFT_KEY,
    match_pickups,
    compute_shift_upserts,
    build_nearby_shift_filter,
    build_partial_shifts,
)
from tillroll.operators.relational import select_with_pushdown_barrier, skew_join
from tillroll.sources.tables import Table
from tillroll.sources.workspace import make_scratch_path
from tillroll.streaming.batches import FILES_PER_BATCH, FeedStream, format_batch_label

# Number of days per partition of the pickup_arrivals table.
_PERIOD_DAYS = 32


def stream_order_pickup_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each pizza's pickup wait time to ``pickup_matches``, regardless of arrival order.

    A matching row can arrive arbitrarily late, so a stream-stream join would keep both feeds in
    the state store indefinitely. They are stored in the ``pickup_arrivals`` table instead. Each
    batch reads only the relevant days from it and shuffles only the rows for its own orders.
    """
    output_dir = output_dir or make_scratch_path(spark, "pickup-matches")
    stream = FeedStream(spark, data_dir, files_per_batch)
    lines_df = stream.feed("customer_orders")
    pickups_df = clean_deliveries(stream.feed("runner_orders"))
    arrivals_df = _union_feeds(lines_df, pickups_df)
    history_table = Table(
        spark, f"{output_dir}/pickup_arrivals", partition_by=["period", "feed"]
    )
    history_table.create(arrivals_df.withColumn("batch", lit(0)).schema)
    matches_table = Table(spark, f"{output_dir}/pickup_matches")
    matches_table.create(match_pickups(lines_df, pickups_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sorted_df = batch_df.sortWithinPartitions(
            *history_table.partition_by, "day", "order_id"
        )
        new_df = history_table.append(
            sorted_df.withColumn("batch", lit(batch_id)), format_batch_label(batch_id)
        )
        matched_df = _match_feed_pickups(new_df, new_df)
        if batch_id > 0:
            history_df = _prune_history(history_table, new_df).filter(
                col("batch") < batch_id
            )
            matched_df = matched_df.unionByName(
                _match_feed_pickups(new_df, history_df)
            ).unionByName(_match_feed_pickups(history_df, new_df))
        matches_table.append(matched_df, format_batch_label(batch_id))

    stream.run(arrivals_df, process_batch, output_dir, "pickup_matches", interval)
    return matches_table.read()


def stream_runner_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each runner's shifts, with pickup count and distance, in ``runner_shifts``.

    Each batch writes only the shifts that it creates, extends or merges.
    """
    output_dir = output_dir or make_scratch_path(spark, "runner-shifts")
    stream = FeedStream(spark, data_dir, files_per_batch)
    deliveries_df = clean_deliveries(stream.feed("runner_orders"))
    pickups_df = deliveries_df.select("runner_id", "pickup_time", "distance_km")
    table = Table(spark, f"{output_dir}/runner_shifts").create(
        build_partial_shifts(pickups_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_shifts_df = build_partial_shifts(batch_df)
        nearby_shifts_df = (
            table.read()
            if table.is_new()
            else table.read(build_nearby_shift_filter(partial_shifts_df))
        )
        changes_df = compute_shift_upserts(nearby_shifts_df, partial_shifts_df)
        table.upsert(
            changes_df,
            SHIFT_KEY,
            format_batch_label(batch_id),
            delete_where=col("superseded"),
        )

    stream.run(pickups_df, process_batch, output_dir, "runner_shifts", interval)
    return table.read()


def _union_feeds(lines: DataFrame, pickups: DataFrame) -> DataFrame:
    """Union both feeds, add ``feed``, ``day`` and ``period``, and drop rows with no timestamp."""
    lines = lines.select(
        "order_id", "pizza_id", "order_time", lit("lines").alias("feed")
    )
    pickups = select_with_pushdown_barrier(
        pickups, "order_id", "runner_id", "pickup_time", lit("pickups").alias("feed")
    )
    epoch_day = unix_date(coalesce("order_time", "pickup_time").cast("date"))
    return (
        lines.unionByName(pickups, allowMissingColumns=True)
        .withColumns({"day": epoch_day, "period": floor(epoch_day / _PERIOD_DAYS)})
        .dropna(subset=["day"])
    )


def _match_feed_pickups(
    line_source_df: DataFrame, pickup_source_df: DataFrame
) -> DataFrame:
    feed = col("feed")
    return match_pickups(
        line_source_df.filter(feed == "lines"),
        pickup_source_df.filter(feed == "pickups"),
    )


def _prune_history(history_table: Table, new_df: DataFrame) -> DataFrame:
    """Read the history of the orders in ``new_df``, limited to days that could contain a match.

    The number of distinct days is small, so they are collected as literals for predicate pushdown.
    """
    batch_days = [day for (day,) in new_df.select("day").distinct().collect()]
    max_wait_days = math.ceil(MAX_WAIT_MINUTES / (24 * 60))
    days = {
        day + offset
        for day in batch_days
        for offset in range(-max_wait_days, max_wait_days + 1)
    }
    periods = {day // _PERIOD_DAYS for day in days}
    candidates_df = history_table.read_partitions(periods).filter(col("day").isin(days))
    return skew_join(
        candidates_df, new_df.select("order_id").distinct(), "order_id", how="left_semi"
    )
