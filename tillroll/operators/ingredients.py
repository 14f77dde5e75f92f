"""Recipe parsing, most frequent customisations and topping usage.

Array entries are matched to topping IDs as strings, so malformed entries such as ``'03'`` or
``'2,7'`` have no match and are ignored. Order lines are pre-aggregated by variant (pizza and
customisations) before recipes are exploded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    posexplode,
    size,
    sort_array,
    unix_date,
    when,
)

from tillroll.functions.dates import week_start
from tillroll.functions.text import join_list, split_list
from tillroll.operators.orders import join_line_counts_to_dispatch
from tillroll.operators.relational import Join, skew_join, get_top_k_names

_CUSTOMISATION_COLUMNS = ("exclusions", "extras")


def add_topping_entry(toppings: DataFrame) -> DataFrame:
    """Add ``entry``, the topping ID cast to a string, as the join key for array entries."""
    return toppings.withColumn("entry", col("topping_id").cast("string"))


def parse_recipes(recipes: DataFrame) -> DataFrame:
    """Parse each pizza's toppings into a ``recipe`` array."""
    return recipes.select("pizza_id", split_list(col("toppings")).alias("recipe"))


def explode_recipes(
    pizza_names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Explode recipes into one row per known pizza and known topping, preserving duplicates."""
    entries = parse_recipes(recipes).select(
        "pizza_id", explode("recipe").alias("entry")
    )
    return entries.join(pizza_names, "pizza_id").join(
        add_topping_entry(toppings), "entry"
    )


def line_portions() -> Column:
    """Return the toppings for a line joined to its recipe: recipe minus exclusions, plus extras."""
    filtered = F.filter("recipe", lambda entry: ~array_contains("exclusions", entry))
    return concat(
        when(size("exclusions") > 0, filtered).otherwise(col("recipe")), "extras"
    )


def dispatched_variants(
    lines: DataFrame, deliveries: DataFrame, *by: str, join: Join = skew_join
) -> DataFrame:
    """Count lines per order, pizza variant and ``by`` columns, and join the dispatch summary."""
    # Serialise the arrays because strings are much cheaper to group by and shuffle.
    serialised = (
        join_list(col(name)).alias(f"packed_{name}") for name in _CUSTOMISATION_COLUMNS
    )
    return join_line_counts_to_dispatch(
        lines, deliveries, *by, "pizza_id", *serialised, join=join
    )


def standard_ingredients(
    pizza_names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Format the recipe for each pizza name as a sorted list of topping names."""
    topping_list = join_list(sort_array(collect_list("topping_name")))
    entries = explode_recipes(pizza_names, recipes, toppings)
    return entries.groupBy("pizza_name").agg(topping_list.alias("standard_ingredients"))


def top_extras(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequently added toppings, regardless of delivery status."""
    return _get_top_toppings(lines, "extras", toppings, "extra_count", k)


def top_exclusions(lines: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most frequently excluded toppings, regardless of delivery status."""
    return _get_top_toppings(lines, "exclusions", toppings, "exclusion_count", k)


def ingredient_usage(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return net topping usage (recipe + extras - exclusions) for picked-up pizzas, highest first.

    Exclusions are subtracted from the totals, so one can offset a topping on another pizza.
    Toppings with a net count of 0 or less are dropped.
    """
    return aggregate_ingredient_usage(
        dispatched_variants(lines, deliveries), recipes, toppings
    )


def aggregate_ingredient_usage(
    line_counts: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Compute :func:`ingredient_usage` from the output of :func:`dispatched_variants`."""
    # Exclusions come first in the array, so an entry's position determines its sign.
    all_entries = concat("exclusions", "extras", "recipe")
    sign = when(col("place") < size("exclusions"), -1).otherwise(1)
    net_portions = (
        _aggregate_picked_up_variants(line_counts, recipes)
        .select("exclusions", "pizzas", posexplode(all_entries).alias("place", "entry"))
        .groupBy("entry")
        .agg(F.sum(sign * col("pizzas")).alias("portions"))
    )
    return _rank_toppings_by_usage(net_portions.filter(col("portions") > 0), toppings)


def ingredient_usage_by_line(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return actual topping usage for picked-up pizzas, applying exclusions per order line."""
    variants = _aggregate_picked_up_variants(
        dispatched_variants(lines, deliveries), recipes
    )
    return _rank_toppings_by_usage(_sum_portions(variants, "pizzas"), toppings)


def weekly_ingredient_demand(
    lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return portions per topping and order week, with a rolling total over four calendar weeks.

    A picked-up pizza is made only once, so it counts once even if it has multiple dispatch rows.
    """
    dated_lines = lines.dropna(subset=["order_time"])
    dated_lines = dated_lines.withColumn("week_start", week_start(col("order_time")))
    line_counts = dispatched_variants(dated_lines, deliveries, "week_start")
    variants = _aggregate_picked_up_variants(line_counts, recipes, "week_start")
    window = Window.partitionBy("topping_id").orderBy(unix_date("week_start"))
    rolling_sum = F.sum("portions").over(window.rangeBetween(-3 * 7, Window.currentRow))
    return (
        _sum_portions(variants, "lines", "week_start")
        .join(add_topping_entry(toppings), "entry")
        .select(
            "week_start",
            "topping_id",
            "portions",
            rolling_sum.alias("portions_last_4_weeks"),
        )
    )


def _get_top_toppings(
    lines: DataFrame, array_col: str, toppings: DataFrame, count_col: str, k: int
) -> DataFrame:
    entries = lines.select(explode(array_col).alias("entry"))
    counts = entries.groupBy("entry").agg(count("*").alias(count_col))
    return get_top_k_names(
        counts.join(add_topping_entry(toppings), "entry"), "topping_name", count_col, k
    )


def _aggregate_picked_up_variants(
    line_counts: DataFrame, recipes: DataFrame, *by: str
) -> DataFrame:
    """Sum picked-up ``lines`` and ``pizzas`` per variant and join its recipe (empty if missing)."""
    pizza_count = col("lines") * col("picked_up")
    return (
        line_counts.filter(col("picked_up") > 0)
        .groupBy(
            *by, "pizza_id", *(f"packed_{name}" for name in _CUSTOMISATION_COLUMNS)
        )
        .agg(F.sum("lines").alias("lines"), F.sum(pizza_count).alias("pizzas"))
        .withColumns(
            {name: split_list(col(f"packed_{name}")) for name in _CUSTOMISATION_COLUMNS}
        )
        .join(parse_recipes(recipes), "pizza_id", "left")
        .withColumn("recipe", coalesce("recipe", array()))
    )


def _sum_portions(variants: DataFrame, count_col: str, *by: str) -> DataFrame:
    entries = variants.select(*by, count_col, explode(line_portions()).alias("entry"))
    return entries.groupBy(*by, "entry").agg(F.sum(count_col).alias("portions"))


def _rank_toppings_by_usage(portions: DataFrame, toppings: DataFrame) -> DataFrame:
    return (
        portions.join(add_topping_entry(toppings), "entry")
        .groupBy("topping_name")
        .agg(F.sum("portions").alias("topping_count"))
        .orderBy(desc("topping_count"), asc_nulls_last("topping_name"))
    )
