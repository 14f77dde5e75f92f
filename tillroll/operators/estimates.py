"""Approximate dashboard metrics in a single pass with fixed memory, shuffling only sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    date_format,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tillroll.functions.dates import month_start
from tillroll.functions.text import is_missing
from tillroll.operators.relational import select_with_pushdown_barrier

ALL_TIME = "all"
# A frequent-items sketch can reach a megabyte, so merging them all in one task is too expensive.
# Pre-aggregate them into this many groups first.
_MERGE_GROUPS = 512


def approx_monthly_orders(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct orders and customers per month and overall (period ``'all'``).

    The HyperLogLog sketches have ``2 ** precision`` registers; 14 gives a standard error of 0.8%.
    The overall row merges the monthly sketches. Lines with a null order time count only there.
    """
    monthly_sketches = lines.groupBy(month_start(col("order_time")).alias("month")).agg(
        count("*").alias("pizzas"),
        hll_sketch_agg("order_id", precision).alias("orders"),
        hll_sketch_agg("customer_id", precision).alias("customers"),
    )
    periods = array_compact(array(date_format("month", "yyyy-MM"), lit(ALL_TIME)))
    # Emit the overall row even when the input is empty.
    overall_row = lines.sparkSession.range(1).select(lit(ALL_TIME).alias("period"))

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
        )

    return (
        monthly_sketches.withColumn("period", explode(periods))
        .unionByName(overall_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            zeroifnull(F.sum("pizzas")).alias("pizzas_ordered"),
            estimate_distinct("orders").alias("approx_orders"),
            estimate_distinct("customers").alias("approx_customers"),
        )
    )


def approx_duration_quantiles(
    deliveries: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery duration in minutes for each pickup hour."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "duration_min", [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    return (
        select_with_pushdown_barrier(deliveries, "pickup_time", "duration_min")
        .dropna()
        .groupBy(hour("pickup_time").alias("pickup_hour"))
        .agg(count("*").alias("trips"), quantiles.alias("quantiles"))
        .select(
            "pickup_hour",
            "trips",
            *(
                col("quantiles")[i].alias(f"p{p}_minutes")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_customisations(
    customer_orders: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate which pizza variants account for at least ``min_share`` of customised lines.

    Variants are compared by their raw feed values. Every variant reaching ``min_share`` is
    returned, and none below ``min_share - tolerance``. The count error is less than ``tolerance``
    times the number of customised lines.
    """
    if not 0 < tolerance <= min_share / 2:
        raise ValueError("tolerance must lie between 0 and half of min_share")
    normalised_cols = {
        name: when(is_missing(col(name)), "").otherwise(col(name))
        for name in ("exclusions", "extras")
    }
    variants = (
        customer_orders.withColumns(normalised_cols)
        .filter((col("exclusions") != "") | (col("extras") != ""))
        .select("pizza_id", "exclusions", "extras")
    )
    # Tracking n items bounds the error at 3.5 / n of the rows. Size n for half the tolerance.
    max_items_tracked = lit(ceil(7 / tolerance))
    threshold = min_share - tolerance / 2
    max_results = lit(ceil(1 / (min_share - tolerance)))
    sketch = call_function("approx_top_k_accumulate", col("variant"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_results)
    return (
        variants.select(to_json(struct("*")).alias("variant"))
        .withColumn("merger", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("customised"))
        # Group by a constant: a global aggregate fails on the empty sketch of an empty partition.
        .groupBy(lit(ALL_TIME))
        .agg(merged_sketch.alias("sketch"), F.sum("customised").alias("customised"))
        .select(inline(top_items), "customised")
        .filter(col("count") >= col("customised") * threshold)
        .select(from_json("item", variants.schema).alias("variant"), "count")
        .select("variant.*", col("count").alias("approx_lines"))
    )
