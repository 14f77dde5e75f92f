"""Market basket analysis. Each basket is a set, so its size is bounded by the catalogue size."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    when,
)

from tillroll.functions.text import LIST_SEPARATOR
from tillroll.operators.ingredients import add_topping_entry
from tillroll.operators.lookups import ArrayMapper
from tillroll.operators.relational import select_with_pushdown_barrier


def products_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the visit co-occurrence count and lift for each pair of menu products.

    Visits are aggregated into distinct product sets before pairs are generated, so the cost of
    pairing depends on the menu size rather than on a customer's daily purchase volume.
    """
    a = col("product_a")
    b = col("product_b")
    visits = col("visits")
    baskets = (
        purchases.dropna(subset=["customer_id", "order_date"])
        .join(menu, "product_id", "left_semi")
        .groupBy("customer_id", "order_date")
        .agg(sort_array(collect_set("product_id")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("visits"))
    )
    # Include self-pairs to get the number of visits containing each product.
    basket_suffix = F.slice("basket", col("place") + 1, size("basket"))
    pair_counts = (
        baskets.select("*", posexplode("basket").alias("place", "product_a"))
        .select(a, explode(basket_suffix).alias("product_b"), visits)
        .groupBy(a, b)
        .agg(F.sum(visits).alias("visits"))
    )
    product_visits = F.max(when(a == b, visits.cast("double")))
    total_visits = baskets.agg(F.sum(visits)).scalar()
    lift = visits.cast("double") * total_visits / (col("visits_a") * col("visits_b"))
    return (
        pair_counts.withColumn("visits_a", product_visits.over(Window.partitionBy(a)))
        .withColumn("visits_b", product_visits.over(Window.partitionBy(b)))
        .filter(a < b)
        .select(a, b, visits.alias("visits_together"), lift.alias("lift"))
    )


def frequent_extra_sets(
    lines: DataFrame, toppings: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of extra toppings using FP-growth.

    ``min_support`` is a fraction of the pizzas with at least one known extra.
    """
    known_topping_mapper = ArrayMapper(
        add_topping_entry(toppings).select("entry", "entry")
    )
    baskets = (
        select_with_pushdown_barrier(
            known_topping_mapper.translate(lines, "extras"), "extras"
        )
        .filter(size("extras") > 0)
        .select(array_distinct("extras").cast("array<long>").alias("items"))
    )
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    topping_ids = sort_array("items").cast("array<string>")
    return itemsets.select(
        array_join(topping_ids, LIST_SEPARATOR).alias("topping_ids"),
        size("items").alias("set_size"),
        col("freq").alias("line_count"),
    )
