"""Estimate runner ratings adjusted for each customer's rating bias."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tillroll.operators.ratings import FIVE_STARS
from tillroll.operators.relational import skew_join
from tillroll.sources.workspace import materialize

# Runner or customer keys with more pairs than this are salted across multiple tasks.
PAIRS_PER_PIECE = 100_000


def adjusted_runner_ratings(
    lines: DataFrame,
    deliveries: DataFrame,
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-8,
    max_steps: int = 200,
) -> DataFrame:
    """Return the rating count, mean rating and adjusted rating for each rated runner.

    A rating is modelled as the global mean plus a runner effect plus a customer effect. The
    effects are fitted by ridge regression with L2 regularisation strength ``penalty``. The adjusted
    rating is the global mean plus the runner effect, accurate to within ``tolerance``.
    """
    pairs = materialize(
        _aggregate_rating_pairs(lines, deliveries, ratings), "rated-pairs"
    )
    (mean,) = pairs.agg(zeroifnull(F.sum("stars") / F.sum("ratings"))).first()
    with (
        _cache_partitioned_pairs(_with_salt_counts(pairs), "runner") as by_runner,
        _cache_partitioned_pairs(by_runner, "customer") as by_customer,
    ):
        effects = _solve_runner_effects(
            by_runner, by_customer, mean, penalty, tolerance, max_steps
        )
    return effects.select(
        "runner_id",
        "ratings",
        (col("stars") / col("ratings")).alias("mean_rating"),
        (col("effect") + mean).alias("adjusted_rating"),
    )


def _aggregate_rating_pairs(
    lines: DataFrame, deliveries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Aggregate the rating count (``ratings``) and sum (``stars``) per runner and customer."""
    customers = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    runners = (
        deliveries.filter("picked_up")
        .groupBy("order_id")
        .agg(F.min("runner_id").alias("runner_id"))
    )
    return (
        ratings.filter(FIVE_STARS.holds())
        .groupBy("order_id")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("stars"))
        .join(customers, "order_id")
        .join(runners, "order_id")
        .dropna(subset=["runner_id", "customer_id"])
        .groupBy("runner_id", "customer_id")
        .agg(F.sum("ratings").alias("ratings"), F.sum("stars").alias("stars"))
    )


def _with_salt_counts(pairs: DataFrame) -> DataFrame:
    """Add the number of salt buckets for each runner and each customer."""
    result = pairs
    for side in ("runner", "customer"):
        key, count_col = f"{side}_id", f"{side}_pieces"
        counts = pairs.groupBy(key).agg(
            ceil(count("*") / PAIRS_PER_PIECE).alias(count_col)
        )
        result = skew_join(result, counts.filter(col(count_col) > 1), key, how="left")
        result = result.fillna({count_col: 1})
    return result


@contextmanager
def _cache_partitioned_pairs(pairs: DataFrame, side: str) -> Iterator[DataFrame]:
    """Cache the pairs, partitioned and sorted by the salted ``side`` key, for reuse across joins.

    Unlike a Parquet directory, a cache preserves partitioning. If an executor is lost, its
    partitions are recomputed from the materialized pairs.
    """
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64("runner_id", "customer_id"), f"{side}_pieces")
    keys = [f"{side}_id", "piece"]
    partitioned = (
        pairs.withColumn("piece", salt)
        .repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
    )
    try:
        yield partitioned.persist()
    finally:
        partitioned.unpersist()


def _salted_join(
    partitioned_pairs: DataFrame, values: DataFrame, side: str
) -> DataFrame:
    """Replicate ``values`` across each key's salt buckets and join without shuffling the pairs."""
    count_col = f"{side}_pieces"
    replicated = values.withColumn(
        "piece", explode(sequence(lit(0), col(count_col) - 1))
    )
    return partitioned_pairs.join(replicated.drop(count_col), [f"{side}_id", "piece"])


def _solve_runner_effects(
    by_runner: DataFrame,
    by_customer: DataFrame,
    mean: float,
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve for each runner's ``effect`` with the preconditioned conjugate gradient method.

    The optimal customer effects are determined by the runner effects, so eliminating them leaves a
    linear system in the runners alone. Its vectors are columns of a DataFrame with one row per
    runner, materialized every iteration; only their inner products are collected. The matrix has
    positive row sums (``margin``) and negative off-diagonal entries, so the maximum of
    ``abs(residual) / margin`` bounds the error in every effect.
    """
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    ratings = col("ratings")
    weight = ratings + penalty
    centred_sum = col("stars") - ratings * mean

    initial_state = _project_through_customers(
        by_customer, by_runner, penalty, absorbed=centred_sum, shared=ratings
    )
    initial_state = initial_state.select(
        "runner_id",
        "runner_pieces",
        "ratings",
        "stars",
        (weight - col("shared")).alias("margin"),
        (centred_sum - col("absorbed")).alias("residual"),
        lit(0.0).alias("effect"),
        lit(0.0).alias("direction"),
    )
    state = materialize(initial_state, "runner-effects")
    prev_norm = 1.0
    for _ in range(max_steps):
        error_bound, norm = state.agg(
            F.max(F.abs(residual) / col("margin")), F.sum(residual * residual / weight)
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state

        state = state.withColumn(
            "direction", residual / weight + norm / prev_norm * direction
        )
        joined = _salted_join(
            by_runner, state.select("runner_id", "runner_pieces", direction), "runner"
        )
        projected = _project_through_customers(
            by_customer, joined, penalty, absorbed=ratings * direction
        )
        state = state.join(projected.select("runner_id", "absorbed"), "runner_id")
        state = state.withColumn("image", weight * direction - col("absorbed"))
        state = materialize(state.drop("absorbed"), "runner-effects")

        (curvature,) = state.agg(F.sum(direction * matvec)).first()
        step_size, prev_norm = norm / curvature, norm
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
    raise RuntimeError(f"The runner effects did not settle within {max_steps} steps")


def _project_through_customers(
    by_customer: DataFrame, source: DataFrame, penalty: float, **exprs: Column
) -> DataFrame:
    """Fit customer effects to each of ``exprs`` and sum them per runner, weighted by rating count.

    ``source`` contains the pairs plus any additional columns that the expressions reference.
    """
    weight = F.sum("ratings") + penalty
    customer_effects = source.groupBy("customer_id", "customer_pieces").agg(
        *((F.sum(expr) / weight).alias(name) for name, expr in exprs.items())
    )
    return (
        _salted_join(by_customer, customer_effects, "customer")
        .groupBy("runner_id", "runner_pieces")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.sum("stars").alias("stars"),
            *(F.sum(col("ratings") * col(name)).alias(name) for name in exprs),
        )
    )
