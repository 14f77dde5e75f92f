"""Predict which orders will get a low rating, so that support can call those customers first."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, bool_or, col, log

from tillroll.functions.dates import minutes_between
from tillroll.functions.numbers import clamp
from tillroll.models.risk import with_risk
from tillroll.operators.orders import order_sizes
from tillroll.operators.ratings import FIVE_STARS
from tillroll.sources.workspace import materialize

# Cap on wait and ride times. Larger values add no signal or are typos, and would distort the fit.
MAX_MINUTES = 90.0


def low_rating_model(
    lines: DataFrame,
    deliveries: DataFrame,
    ratings: DataFrame,
    cutoff: date,
    threshold: int = 2,
) -> DataFrame:
    """Return the low-rating label and predicted risk for each rated order from ``cutoff`` onwards.

    A rating is low if it is at most ``threshold``. The model is a logistic regression on wait time,
    ride time, order size and dispatch status. If the training data has fewer than two classes,
    every order gets the smoothed rate of low ratings.
    """
    examples = materialize(
        _build_examples(lines, deliveries, ratings, threshold), "rated-orders"
    )
    before_cutoff = col("order_time").cast("date") < cutoff
    scored = with_risk(
        examples.filter(~before_cutoff), examples.filter(before_cutoff), "rated_low"
    )
    return scored.select("order_id", "rated_low", "risk")


def _build_examples(
    lines: DataFrame, deliveries: DataFrame, ratings: DataFrame, threshold: int
) -> DataFrame:
    """Build one example per rated order, with features from the order and dispatch feeds only."""
    labels = (
        ratings.filter(FIVE_STARS.holds())
        .groupBy("order_id")
        .agg((F.min("rating") <= threshold).alias("rated_low"))
    )
    dispatch_stats = deliveries.groupBy("order_id").agg(
        F.max("pickup_time").alias("pickup_time"),
        F.max("duration_min").cast("double").alias("ride"),
        bool_or(~col("ok_lenient")).alias("ever_cancelled"),
        bool_and(~col("ok_lenient")).alias("always_cancelled"),
        bool_and(~col("picked_up")).alias("never_picked_up"),
    )
    flags = ("ever_cancelled", "always_cancelled", "never_picked_up")
    features = array(
        *_minutes_features(minutes_between(col("order_time"), col("pickup_time"))),
        *_minutes_features(col("ride")),
        log("pizzas"),
        *(col(flag).eqNullSafe(True).cast("double") for flag in flags),
    )
    return (
        labels.join(order_sizes(lines), "order_id")
        .join(dispatch_stats, "order_id", "left")
        .select("order_id", "order_time", "rated_low", features.alias("features"))
    )


def _minutes_features(minutes: Column) -> tuple[Column, Column]:
    """Return the clamped minutes and a missing-value indicator."""
    return clamp(minutes, 0.0, MAX_MINUTES), minutes.isNull().cast("double")
