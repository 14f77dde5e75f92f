"""Batch appends and upserts for the ratings tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ratings import (
    FIVE_STARS,
    RatingScale,
    latest_ratings,
    compute_rating_upserts,
)
from tillroll.sources.inputs import check_schema
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Table


class RatingRangeError(ValueError):
    """Raised when a batch contains an out-of-range rating."""


def get_or_create_ratings_table(spark: SparkSession, path: str) -> Table:
    """Return the ratings table at ``path``, creating it with the declared schema if missing."""
    return Table(spark, path).create(SCHEMAS["rating_feed"])


def append_batch(
    table: Table, batch: DataFrame, load_id: str = "", scale: RatingScale = FIVE_STARS
) -> None:
    """Append all of ``batch``, or raise :class:`RatingRangeError` without writing any rows."""
    invalid_count = batch.filter(scale.broken()).count()
    if invalid_count:
        raise RatingRangeError(
            f"{invalid_count} ratings lie outside {scale.low} to {scale.high}"
        )
    table.append(batch, load_id)


def merge_batch(
    table: Table, batch: DataFrame, scale: RatingScale = FIVE_STARS
) -> None:
    """Upsert the valid rows of ``batch`` into a table with one rating per order.

    Only ratings that supersede the stored ones are written, so late or replayed batches are safe.
    """
    check_schema("batch of ratings", batch.schema, SCHEMAS["rating_feed"])
    current = table.lookup(batch.select("order_id").distinct())
    table.upsert(
        compute_rating_upserts(current, latest_ratings(batch, scale)), key=["order_id"]
    )
