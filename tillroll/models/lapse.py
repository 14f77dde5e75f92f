"""Predict customer churn to prioritise win-back efforts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tillroll.models.risk import with_risk
from tillroll.sources.workspace import materialize

# Smoothing added to the days between first and last visit, so a single visit has a defined rate.
_SETTLING_DAYS = 30


def customer_lapse_model(
    purchases: DataFrame, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """Return the lapse label and predicted risk for each customer seen before ``cutoff``.

    A customer lapses by making no visit for ``horizon_days``. Training uses a snapshot taken that
    many days before the cutoff, so no data from the cutoff onwards leaks into the risk scores.
    """
    visits = purchases.select("customer_id", "order_date").dropna().distinct()
    snapshot_dates = [cutoff - timedelta(horizon_days), cutoff]
    days_ago = datediff("as_of", "order_date")
    days_since_visit = when(days_ago > 0, days_ago)
    snapshots = (
        visits.withColumn("as_of", explode(lit(snapshot_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(days_since_visit).alias("days_since_last"),
            F.max(days_since_visit).alias("days_since_first"),
            count(days_since_visit).alias("visits"),
            count_if(days_ago.between(1, horizon_days)).alias("recent_visits"),
            (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
        )
        .filter(col("visits") > 0)
    )
    recency = col("days_since_last")
    visit_rate = col("visits") / (col("days_since_first") - recency + _SETTLING_DAYS)
    missed_visits = recency * visit_rate
    features = array(
        *map(log, (recency, visit_rate, "visits")),
        *map(log1p, (missed_visits, "recent_visits"))
    )
    examples = materialize(snapshots.withColumn("features", features), "standings")
    train_df, test_df = (examples.filter(col("as_of") == day) for day in snapshot_dates)
    scored = with_risk(test_df, train_df, "lapsed")
    return scored.select("customer_id", "days_since_last", "lapsed", "risk")
