"""Streaming ingestion of the rating feed and weekly sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.cleansing import clean_weekly_sales
from tillroll.operators.ratings import FIVE_STARS
from tillroll.operators.sales import monthly_platform_totals
from tillroll.plans.delivery.rating_tables import (
    merge_batch,
    get_or_create_ratings_table,
)
from tillroll.plans.sales.jobs import get_sales_table
from tillroll.sources.tables import Table
from tillroll.sources.workspace import make_scratch_path
from tillroll.streaming.batches import FILES_PER_BATCH, FeedStream, format_batch_label


def stream_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append valid ratings to ``ratings`` and out-of-range ratings to ``quarantine``.

    Returns the rows of both tables, with the table's name in ``destination``.
    """
    output_dir = output_dir or make_scratch_path(spark, "ratings-ingest")
    stream = FeedStream(spark, data_dir, files_per_batch)
    ratings_df = stream.feed("rating_feed")
    routes = {"ratings": ~FIVE_STARS.broken(), "quarantine": FIVE_STARS.broken()}
    tables = {
        name: get_or_create_ratings_table(spark, f"{output_dir}/{name}")
        for name in routes
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, condition in routes.items():
            tables[name].append(
                batch_df.filter(condition), format_batch_label(batch_id)
            )

    stream.run(ratings_df, process_batch, output_dir, "ratings", interval)
    valid_df, quarantined_df = (
        table.read().withColumn("destination", lit(name))
        for name, table in tables.items()
    )
    return valid_df.unionByName(quarantined_df)


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each order's latest rating into ``latest_ratings`` as submissions arrive."""
    output_dir = output_dir or make_scratch_path(spark, "latest-ratings")
    stream = FeedStream(spark, data_dir, files_per_batch)
    ratings_df = stream.feed("rating_feed")
    table = get_or_create_ratings_table(spark, f"{output_dir}/latest_ratings")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_batch(table, batch_df)

    stream.run(ratings_df, process_batch, output_dir, "latest_ratings", interval)
    return table.read()


def stream_weekly_sales_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append weekly sales to ``clean_weekly_sales`` and update ``monthly_platform_totals``."""
    output_dir = output_dir or make_scratch_path(spark, "weekly-sales-load")
    stream = FeedStream(spark, data_dir, files_per_batch)
    cleansed_df = clean_weekly_sales(stream.feed("weekly_sales"))
    sales_table = get_sales_table(spark, output_dir).create(cleansed_df.schema)
    totals_table = Table(spark, f"{output_dir}/monthly_platform_totals")
    totals_table.create(monthly_platform_totals(cleansed_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = sales_table.append(batch_df, format_batch_label(batch_id))
        totals_table.replace(
            monthly_platform_totals(appended_df, totals_table.read()),
            format_batch_label(batch_id),
        )

    stream.run(cleansed_df, process_batch, output_dir, "clean_weekly_sales", interval)
    return totals_table.read()
