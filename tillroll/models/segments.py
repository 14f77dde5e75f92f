"""Segment loyalty customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lit, log1p, unix_date

from tillroll.sources.workspace import materialize

_FEATURE_COLUMNS = ("total_spent", "visit_days", "days_since_last")


def customer_segments(
    purchases: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's total spend, visit days, days since last visit and ``segment``.

    ``purchases`` comes from ``loyalty.priced_purchases``. Segments are k-means clusters of the
    three features, log-transformed and standardised so that a few large accounts do not dominate.
    """
    customers = materialize(
        purchases.dropna(subset=["customer_id", "order_date"])
        .filter(col("spend") >= 0)
        .groupBy("customer_id")
        .agg(
            F.sum("spend").alias("total_spent"),
            count_distinct("order_date").alias("visit_days"),
            F.max(unix_date("order_date")).alias("last_day"),
        ),
        "customer-traits",
    )
    (latest_day,) = customers.agg(F.max("last_day")).first()
    customers = customers.withColumn(
        "days_since_last", lit(latest_day) - col("last_day")
    )
    if latest_day is None:
        return customers.select(
            "customer_id", *_FEATURE_COLUMNS, lit(0).alias("segment")
        )

    features_df = customers.withColumn(
        "traits", array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=0.005,
        solver="row",
        predictionCol="segment",
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select("customer_id", *_FEATURE_COLUMNS, "segment")
    )
