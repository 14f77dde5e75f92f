"""Streaming job that tracks order status across the order, dispatch and rating feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleansing import clean_deliveries, clean_order_lines
from tillroll.operators.status import merge_statuses, build_status_events
from tillroll.sources.tables import Table
from tillroll.sources.workspace import make_scratch_path
from tillroll.streaming.batches import FILES_PER_BATCH, FeedStream, format_batch_label


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each order's status, size, timestamps and latest rating in ``order_status``.

    The table also stores ``rating_time`` to distinguish late-arriving ratings from newer ones.
    """
    output_dir = output_dir or make_scratch_path(spark, "order-status")
    stream = FeedStream(spark, data_dir, files_per_batch)
    events_df = build_status_events(
        clean_order_lines(stream.feed("customer_orders")),
        clean_deliveries(stream.feed("runner_orders")),
        stream.feed("rating_feed"),
    )
    table = Table(spark, f"{output_dir}/order_status").create(
        merge_statuses(events_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.lookup(batch_df.select("order_id").distinct())
        table.upsert(
            merge_statuses(batch_df.unionByName(existing_df)),
            ["order_id"],
            format_batch_label(batch_id),
        )

    stream.run(events_df, process_batch, output_dir, "order_status", interval)
    return table.read().drop("rating_time")
