"""Customer ratings: range validation, the latest rating per order, and rated deliveries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collate,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
)

from tillroll.functions.dates import seconds_between
from tillroll.functions.numbers import rounded_ratio, speed_per_hour
from tillroll.functions.text import NULL_TEXT
from tillroll.operators.relational import Join, skew_join


@dataclass(frozen=True)
class RatingScale:
    """The inclusive rating range ``low`` to ``high``. Null is neither in range nor a violation."""

    low: int = 1
    high: int = 5

    def holds(self) -> Column:
        """Return a predicate that is true where ``rating`` is in range."""
        return col("rating").between(self.low, self.high)

    def broken(self) -> Column:
        """Return a predicate that is true where ``rating`` is out of range; never null."""
        return col("rating").isNotNull() & ~self.holds()


FIVE_STARS = RatingScale()


def rejected_batches(ratings: DataFrame, scale: RatingScale = FIVE_STARS) -> DataFrame:
    """Return the daily batches containing an out-of-range rating. Undated rows form one batch."""
    return (
        ratings.groupBy(_batch_date())
        .agg(count("*").alias("batch_rows"), count_if(scale.broken()).alias("bad_rows"))
        .filter(col("bad_rows") > 0)
    )


def filter_accepted_ratings(
    ratings: DataFrame, rejected_batches: DataFrame
) -> DataFrame:
    """Return all ratings whose daily batch is not in ``rejected_batches``."""
    batched_ratings = ratings.select("*", _batch_date())
    return skew_join(
        batched_ratings, rejected_batches, "batch_date", how="left_anti"
    ).drop("batch_date")


def latest_ratings(ratings: DataFrame, scale: RatingScale = FIVE_STARS) -> DataFrame:
    """Return each order's latest in-range rating, breaking ties by highest rating, then comment."""
    return (
        ratings.filter(col("order_id").isNotNull() & scale.holds())
        .groupBy("order_id")
        .agg(F.max(_rating_sort_key()).alias("latest"))
        .select("order_id", "latest.rating", "latest.comment", "latest.rating_time")
    )


def compute_rating_upserts(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` (one per order) that are new or supersede the ``current`` rating."""
    current_sort_key = col("held")
    return (
        candidates.join(
            current.select("order_id", _rating_sort_key().alias("held")),
            "order_id",
            "left",
        )
        .filter(current_sort_key.isNull() | (_rating_sort_key() > current_sort_key))
        .drop("held")
    )


def rating_comment_terms(
    ratings: DataFrame,
    min_reviews: int = 5,
    low_threshold: int = 2,
    scale: RatingScale = FIVE_STARS,
) -> DataFrame:
    """Return review counts and the average rating for each unigram and bigram in the comments.

    A review is an in-range rating with a comment; exact duplicates count once. A word is a
    lowercased sequence of Unicode letters, marks and numbers.
    """
    reviews = ratings.filter(scale.holds() & (col("comment") != NULL_TEXT)).distinct()
    # The UNICODE collation makes lowercasing independent of the machine's locale.
    lowercased = collate(lower(collate("comment", "UNICODE")), "UTF8_BINARY")
    words = regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words")
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    terms = array_distinct(concat("words", array_compact(bigrams)))
    return (
        reviews.select("rating", words)
        .select("rating", explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            count("*").alias("reviews"),
            count_if(col("rating") <= low_threshold).alias("low_reviews"),
            rounded_ratio(F.sum("rating"), count("*"), precision=3).alias("avg_rating"),
        )
        .filter(col("reviews") >= min_reviews)
    )


def delivery_report(
    lines: DataFrame, deliveries: DataFrame, ratings: DataFrame, join: Join = skew_join
) -> DataFrame:
    """Return picked-up orders with rating, wait, duration, speed and size, including unrated ones.

    There is one row per distinct customer, order time, trip and rating of an order. Duplicates in
    each input are collapsed to counts before the joins. ``total_pizzas`` is the product of those
    counts, so two identical ratings double it.
    """
    pizza_counts = lines.groupBy("order_id", "customer_id", "order_time").agg(
        count("pizza_id").alias("pizzas")
    )
    trip_counts = (
        deliveries.filter("picked_up")
        .groupBy("order_id", "runner_id", "pickup_time", "distance_km", "duration_min")
        .agg(count("*").alias("trips"))
    )
    rating_counts = ratings.groupBy("order_id", "rating").agg(count("*").alias("votes"))
    wait_seconds = seconds_between(col("order_time"), col("pickup_time"))
    return join(
        pizza_counts, trip_counts.join(rating_counts, "order_id", "left"), "order_id"
    ).select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        rounded_ratio(wait_seconds, lit(60), precision=18).alias(
            "time_between_order_pickup_mins"
        ),
        col("duration_min").alias("delivery_duration_mins"),
        speed_per_hour(col("distance_km"), col("duration_min")).alias(
            "avg_speed_km_per_hour"
        ),
        (col("pizzas") * col("trips") * coalesce("votes", lit(1))).alias(
            "total_pizzas"
        ),
    )


def _batch_date() -> Column:
    return col("rating_time").cast("date").alias("batch_date")


def _rating_sort_key() -> Column:
    """Return a sort key whose maximum is the latest rating. Null struct fields sort lowest."""
    return struct("rating_time", "rating", "comment")
