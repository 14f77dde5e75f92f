"""Format order labels and ingredient lists for the kitchen. Names are sorted in byte order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.functions.text import LIST_SEPARATOR
from tillroll.operators.ingredients import (
    line_portions,
    explode_recipes,
    parse_recipes,
    add_topping_entry,
)
from tillroll.operators.lookups import ArrayMapper, inline_if_small
from tillroll.operators.orders import is_customised
from tillroll.operators.relational import skew_join

# Fixed strings used to format labels and ingredient lists.
EXCLUDE_HEADING = " - Exclude "
EXTRA_HEADING = " - Extra "
INGREDIENTS_HEADING = ": "
QUANTITY_SUFFIX = "x"


def line_labels(
    lines: DataFrame, pizza_names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Label each order line with a known pizza, e.g. ``Garden - Exclude Fig - Extra Egg, Kale``."""
    mapped_lines = _build_topping_name_mapper(toppings).translate(
        lines, "exclusions", "extras"
    )
    return mapped_lines.join(pizza_names, "pizza_id").select(
        "order_id", _format_label()
    )


def order_labels(
    lines: DataFrame, pizza_names: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Build one label per order and known pizza, merging the customisations of all its lines."""
    # Exclusions come first in the array, so an entry's position identifies its source column.
    customisations = posexplode_outer(concat("exclusions", "extras")).alias(
        "place", "entry"
    )
    is_exclusion = col("place") < col("excluded")

    def collect_names(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("topping_name"))))

    return (
        lines.select(
            "order_id", "pizza_id", size("exclusions").alias("excluded"), customisations
        )
        .join(add_topping_entry(toppings), "entry", "left")
        .groupBy("order_id", "pizza_id")
        .agg(
            collect_names(is_exclusion).alias("exclusions"),
            collect_names(~is_exclusion).alias("extras"),
        )
        .join(pizza_names, "pizza_id")
        .select("order_id", _format_label())
    )


def line_ingredient_lists(
    lines: DataFrame, pizza_names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Build the full ingredient list for each order line, e.g. ``Garden: Egg, 3xFig, Kale``."""
    topping_mapper = _build_topping_name_mapper(toppings)
    # Many pizzas are not customised, so precompute the standard list once per recipe.
    standard_lists = parse_recipes(recipes).withColumn("portions", col("recipe"))
    standard_lists = topping_mapper.translate(standard_lists, "portions").select(
        "pizza_id", "recipe", _format_with_quantities(col("portions")).alias("standard")
    )
    lines_with_portions = (
        lines.join(pizza_names, "pizza_id")
        .join(standard_lists, "pizza_id")
        .withColumn(
            "portions", when(is_customised(), line_portions()).otherwise(array())
        )
    )
    custom_list = when(is_customised(), _format_with_quantities(col("portions")))
    return topping_mapper.translate(lines_with_portions, "portions").select(
        "order_id", _format_ingredients_list(custom_list.otherwise(col("standard")))
    )


def order_ingredient_lists(
    lines: DataFrame, pizza_names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Build one combined list of recipe toppings per order and pizza name.

    A recipe topping that is also an extra is marked ``2x``, even if it is also excluded. Extras
    outside the recipe are omitted. The recipes therefore determine all candidate labels and their
    order, so each line only contributes label indices. The cost per line is proportional to its
    recipe length, and negligible if it has no customisations.
    """
    candidate_labels = inline_if_small(
        _build_candidate_labels(pizza_names, recipes, toppings)
    )
    indexed_labels = transform("labels", lambda label, i: label.withField("place", i))
    pizza_labels = F.filter(
        indexed_labels, lambda label: label["pizza_id"] == col("pizza_id")
    )
    labels_by_pizza = (
        candidate_labels.withColumn(
            "pizza_id", explode(array_distinct("labels.pizza_id"))
        )
        .withColumn("labels", pizza_labels)
        .withColumn(
            "usual", F.filter("labels", lambda label: ~label["doubled"])["place"]
        )
    )

    def matches_line(label: Column) -> Column:
        entry = label["entry"]
        is_doubled = label["doubled"]
        is_standard = ~is_doubled & ~array_contains("exclusions", entry)
        return when(array_contains("extras", entry), is_doubled).otherwise(is_standard)

    indices = when(
        is_customised(), F.filter("labels", matches_line)["place"]
    ).otherwise(col("usual"))
    # Spark sorts entire input rows for collect_list, so drop the labels before aggregating.
    order_indices = (
        lines.join(labels_by_pizza, "pizza_id")
        .select("order_id", "pizza_name", indices.alias("places"))
        .groupBy("order_id", "pizza_name")
        .agg(sort_array(flatten(collect_list("places"))).alias("places"))
    )
    label_texts = candidate_labels.select(
        "pizza_name", col("labels.text").alias("texts")
    )
    formatted = array_join(
        transform("places", lambda i: get("texts", i)), LIST_SEPARATOR
    )
    topping_list = when(size("places") > 0, formatted)
    return skew_join(order_indices, label_texts, "pizza_name").select(
        "order_id", _format_ingredients_list(topping_list)
    )


def _build_candidate_labels(
    pizza_names: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Collect each recipe entry's plain and ``2x`` labels per pizza name, in display order."""
    text = concat_ws(QUANTITY_SUFFIX, when(col("doubled"), "2"), "topping_name").alias(
        "text"
    )
    label = struct("topping_name", text, "pizza_id", "entry", "doubled")
    return (
        explode_recipes(pizza_names, recipes, toppings)
        .dropna(subset=["topping_name"])
        .withColumn("doubled", explode(lit([False, True])))
        .groupBy("pizza_name")
        .agg(sort_array(collect_list(label)).alias("labels"))
    )


def _build_topping_name_mapper(toppings: DataFrame) -> ArrayMapper:
    return ArrayMapper(add_topping_entry(toppings).select("entry", "topping_name"))


def _format_with_quantities(names: Column) -> Column:
    """Format sorted names with counts for duplicates, e.g. ``Egg, 3xFig``; return null if empty."""

    def format_name(name: Column) -> Column:
        quantity = size(names) - size(array_remove(names, name))
        return when(quantity > 1, concat_ws(QUANTITY_SUFFIX, quantity, name)).otherwise(
            name
        )

    unique_names = array_distinct(names)
    labels = when(
        size(unique_names) < size(names), transform(unique_names, format_name)
    )
    return when(size(names) > 0, array_join(labels.otherwise(names), LIST_SEPARATOR))


def _format_label() -> Column:
    """Format a label from ``pizza_name`` and the sorted names in ``exclusions`` and ``extras``."""

    def format_section(heading: str, column: str) -> Column:
        topping_list = array_join(array_distinct(column), LIST_SEPARATOR)
        return when(size(column) > 0, concat(lit(heading), topping_list)).otherwise("")

    sections = format_section(EXCLUDE_HEADING, "exclusions"), format_section(
        EXTRA_HEADING, "extras"
    )
    return concat("pizza_name", *sections).alias("order_item")


def _format_ingredients_list(topping_list: Column) -> Column:
    """Prefix ``topping_list`` with ``pizza_name``; return null if either is null."""
    return concat("pizza_name", lit(INGREDIENTS_HEADING), topping_list).alias(
        "ingredients_list"
    )
