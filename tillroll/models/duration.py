"""Predict delivery duration at pickup time."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    get,
    lit,
    log,
    log1p,
    regr_sxx,
    regr_sxy,
    zeroifnull,
)

from tillroll.operators.relational import select_with_pushdown_barrier, skew_join
from tillroll.sources.workspace import materialize

# Fallback prediction when there is no training data.
DEFAULT_MINUTES = 20.0


@dataclass(frozen=True)
class DurationModel:
    """A log-linear model, since distance, hour and runner pace have multiplicative effects:

    ``ln(minutes) = slope * ln(1 + km) + by_hour[hour of pickup] + the runner's pace``
    """

    slope: float
    by_hour: Sequence[float]
    paces: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, shrinkage: float = 2.0) -> Self:
        """Fit the slope and hourly intercepts by least squares, then each runner's pace.

        Pace is the mean residual, regularised by ``shrinkage`` pseudo-observations of zero.
        """
        x = log1p("distance_km")
        y = log("duration_min")
        hourly_stats = (
            trips.groupBy(F.hour("pickup_time").alias("hour"))
            .agg(
                avg(x).alias("x"),
                avg(y).alias("y"),
                regr_sxx(y, x).alias("sxx"),
                regr_sxy(y, x).alias("sxy"),
            )
            .collect()
        )
        # Adding 1 is a small ridge penalty that stabilises the slope if distances barely vary.
        slope = sum(row.sxy for row in hourly_stats) / (
            sum(row.sxx for row in hourly_stats) + 1
        )
        intercepts = {row.hour: row.y - slope * row.x for row in hourly_stats}
        fallback = (
            sum(intercepts.values()) / len(intercepts)
            if intercepts
            else math.log(DEFAULT_MINUTES)
        )
        by_hour = [intercepts.get(hour, fallback) for hour in range(24)]
        pace = F.sum(y - _baseline_log_minutes(slope, by_hour)) / (
            count("*") + shrinkage
        )
        paces = (
            trips.dropna(subset=["runner_id"])
            .groupBy("runner_id")
            .agg(pace.alias("pace"))
        )
        return cls(slope, by_hour, paces)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Unseen runners get the baseline prediction."""
        minutes = exp(
            _baseline_log_minutes(self.slope, self.by_hour) + zeroifnull("pace")
        )
        trips_with_pace = skew_join(trips, self.paces, "runner_id", how="left")
        return trips_with_pace.withColumn("predicted_minutes", minutes).drop("pace")


def delivery_duration_model(deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted minutes for measured trips picked up on or after ``cutoff``."""
    columns = ("order_id", "runner_id", "pickup_time", "distance_km", "duration_min")
    is_measured = (col("distance_km") > 0) & (col("duration_min") > 0)
    trips = materialize(
        select_with_pushdown_barrier(deliveries, *columns).filter(is_measured),
        "measured-trips",
    )
    before_cutoff = col("pickup_time").cast("date") < cutoff
    model = DurationModel.fit(trips.filter(before_cutoff))
    return model.predict(trips.filter(~before_cutoff)).select(
        "order_id",
        "runner_id",
        "distance_km",
        col("duration_min").alias("actual_minutes"),
        "predicted_minutes",
    )


def _baseline_log_minutes(slope: float, by_hour: Sequence[float]) -> Column:
    """Return a trip's predicted log duration, excluding the runner's pace."""
    return slope * log1p("distance_km") + get(lit(list(by_hour)), F.hour("pickup_time"))
