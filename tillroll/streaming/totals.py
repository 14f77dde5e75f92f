"""Running totals: pizzas per hour and points per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators import cleansing, loyalty, orders
from tillroll.sources.inputs import read_input
from tillroll.sources.tables import Table
from tillroll.sources.workspace import make_scratch_path
from tillroll.streaming.batches import FILES_PER_BATCH, FeedStream, format_batch_label

_BALANCES_SCHEMA = (
    "customer_id string, total_items bigint, total_points bigint, last_order_date date"
)


def stream_hourly_order_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly counts of ordered and customised pizzas in ``hourly_order_volume``."""
    output_dir = output_dir or make_scratch_path(spark, "hourly-order-volume")
    stream = FeedStream(spark, data_dir, files_per_batch)
    lines_df = stream.feed("customer_orders")
    volume_df = orders.hourly_order_volume(cleansing.clean_order_lines(lines_df))
    table = Table(spark, f"{output_dir}/hourly_order_volume").create(volume_df.schema)

    def process_batch(updated_hours_df: DataFrame, _: int) -> None:
        # Rows are totals, not increments, so the upsert is idempotent on replay.
        table.upsert(updated_hours_df, ["hour_start"])

    stream.run(
        volume_df,
        process_batch,
        output_dir,
        "hourly_order_volume",
        interval,
        mode="update",
    )
    return table.read()


def stream_loyalty_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    scheme: loyalty.PointsScheme = loyalty.STANDARD_SCHEME,
) -> DataFrame:
    """Maintain each customer's loyalty points in ``points_balances``.

    Points are calculated from the menu and member tables as of processing time.
    Each batch is pre-aggregated to daily visits before the join to members, which reduces skew
    from high-volume customers; a streaming aggregation would have to join first.
    """
    output_dir = output_dir or make_scratch_path(spark, "points-balances")
    stream = FeedStream(spark, data_dir, files_per_batch)
    purchases_df = stream.feed("purchases")
    table = Table(spark, f"{output_dir}/points_balances").create(
        StructType.fromDDL(_BALANCES_SCHEMA)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        menu_df, members_df = (
            read_input(spark, data_dir, name) for name in ("menu", "loyalty_members")
        )
        visits_df = loyalty.aggregate_daily_visits(
            loyalty.priced_purchases(batch_df, menu_df, scheme)
        )
        # Filter members and balances to the batch's customers so a small batch shuffles neither.
        customer_ids_df = batch_df.select("customer_id").distinct()
        members_df = members_df.join(customer_ids_df, "customer_id", "left_semi")
        changes_df = loyalty.points_balances(
            visits_df, members_df, table.lookup(customer_ids_df)
        )
        table.upsert(changes_df, ["customer_id"], format_batch_label(batch_id))

    stream.run(purchases_df, process_batch, output_dir, "points_balances", interval)
    return table.read()
