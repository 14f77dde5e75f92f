"""Recommend menu items that a customer has not purchased.

The model is a sparse item-item similarity table of products that are co-purchased more than their
popularity explains. Training and scoring use only joins, so the menu can be of any size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    log1p,
    row_number,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tillroll.operators.relational import skew_join
from tillroll.sources.workspace import materialize

# Round sums to this many decimals so that floating-point summation order cannot break ties.
_DECIMALS = 9


def product_recommendations(
    purchases: DataFrame,
    menu: DataFrame,
    cutoff: date,
    top_k: int = 3,
    favourites: int = 12,
    neighbours: int = 30,
) -> DataFrame:
    """Return the ``top_k`` unpurchased menu products per customer who bought before ``cutoff``.

    Only a customer's ``favourites`` most purchased products are paired with their full history,
    so the cost is linear in their purchases rather than quadratic. Each product keeps its nearest
    ``neighbours``. If these yield too few candidates, best sellers are used as a fallback, so a
    customer gets fewer than ``top_k`` only if the menu has no more unpurchased products.
    """
    history = purchases.filter(
        col("customer_id").isNotNull() & (col("order_date") < cutoff)
    )
    preferences = materialize(
        _compute_preferences(history.join(menu, "product_id", "left_semi")), "tastes"
    )
    top_products = preferences.filter(col("place") <= favourites).selectExpr(
        "customer_id", "product_id AS favourite", "units AS devotion"
    )
    scores = skew_join(
        top_products,
        _find_similar_products(top_products, preferences, neighbours),
        "favourite",
    ).select(
        "customer_id", "product_id", (col("devotion") * col("closeness")).alias("score")
    )
    purchased = preferences.select(
        "customer_id", "product_id", lit(True).alias("tried")
    )
    candidates = (
        scores.unionByName(
            _rank_best_sellers(preferences, menu, top_k), allowMissingColumns=True
        )
        .unionByName(purchased, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.round(F.sum("score"), _DECIMALS).alias("score"),
            F.min("slot").alias("slot"),
            F.max("tried").alias("tried"),
        )
        .filter(col("tried").isNull())
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), asc_nulls_last("slot"), "product_id"
    )
    rank = row_number().over(rank_window).alias("suggestion_rank")
    ranked = candidates.select("customer_id", rank, "product_id")
    return ranked.filter(col("suggestion_rank") <= top_k)


def _compute_preferences(history: DataFrame) -> DataFrame:
    """Compute ``units``, rank (``place``) and log-scaled ``share`` per customer and product."""
    by_customer = Window.partitionBy("customer_id")
    log_units = log1p("units")
    # Break ties by hash so that the same products are not ranked last for every customer.
    rank_window = by_customer.orderBy(
        desc("units"), xxhash64("customer_id", "product_id")
    )
    unit_counts = history.groupBy("customer_id", "product_id").agg(
        count("*").alias("units")
    )
    return unit_counts.withColumns(
        {
            "place": row_number().over(rank_window),
            "share": log_units / F.sum(log_units).over(by_customer),
        }
    )


def _find_similar_products(
    top_products: DataFrame, preferences: DataFrame, neighbours: int
) -> DataFrame:
    """Find each favourite's nearest neighbours by co-purchase share / sqrt(popularity)."""
    popularity = preferences.groupBy("product_id").agg(
        F.sum("share").alias("popularity")
    )
    co_purchases = (
        skew_join(preferences, top_products, "customer_id")
        .filter(col("favourite") != col("product_id"))
        .groupBy("favourite", "product_id")
        .agg(F.sum(log1p("devotion") * col("share")).alias("weight"))
    )
    by_favourite = Window.partitionBy("favourite")
    similarity = col("weight") / F.sum("weight").over(by_favourite) / sqrt("popularity")
    rank = row_number().over(by_favourite.orderBy(desc("closeness"), "product_id"))
    return (
        skew_join(co_purchases, popularity, "product_id")
        .withColumn("closeness", F.round(similarity, _DECIMALS))
        .withColumn("place", rank)
        .filter(col("place") <= neighbours)
    )


def _rank_best_sellers(
    preferences: DataFrame, menu: DataFrame, top_k: int
) -> DataFrame:
    """Return ``top_k`` more best sellers than each customer has tried, ranked in ``slot``."""
    buyer_counts = preferences.groupBy("product_id").agg(count("*").alias("buyers"))
    rank = row_number().over(Window.orderBy(desc("buyers"), "product_id")).alias("slot")
    best_sellers = menu.join(buyer_counts, "product_id", "left").select(
        "product_id", rank
    )
    max_rank = col("place") + top_k
    ranks = sequence(when(col("place") == 1, 1).otherwise(max_rank), max_rank)
    return skew_join(
        preferences.select("customer_id", explode(ranks).alias("slot")),
        best_sellers,
        "slot",
    )
