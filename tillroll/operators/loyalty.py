"""Spend, visit and points metrics for the restaurant's loyalty scheme.

A shared counter card can account for a large share of purchases, skewing the customer key. Before
any join or window by customer, purchases are therefore pre-aggregated into *visits* (one row per
customer and day) or *units* (counts per visit and product). The row count per card is then bounded
by the number of days and menu products.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    months_between,
    rank,
    trim,
    upper,
    when,
    zeroifnull,
)

from tillroll.functions.dates import month_start
from tillroll.functions.numbers import percentage, sum_where, lookup_value
from tillroll.operators.relational import repeat_rows, get_top_k_names

# The length of the welcome period, which starts on a member's join date.
WELCOME_DAYS = 7

_MEASURES = (
    "items",
    "priced_items",
    "spend",
    "points",
    "welcome_stacked",
    "welcome_unstacked",
)


@dataclass(frozen=True)
class PointsScheme:
    """Rules for earning loyalty points.

    Each currency unit spent earns ``rate`` points, multiplied by the product's factor in ``bonus``
    and, during a member's welcome period, by ``welcome_factor``.
    """

    rate: int = 10
    bonus: Mapping[str, int] = field(default_factory=lambda: {"sushi": 2})
    welcome_factor: int = 2


STANDARD_SCHEME = PointsScheme()


def priced_purchases(
    purchases: DataFrame, menu: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Compute additive measures for each row of purchases or units.

    Per unit, ``items`` is 1, and ``priced_items`` is 1 if the product has a price. ``spend`` is
    the price, ``points`` is the standard points earned, and the two ``welcome_`` columns are the
    points it would earn in a welcome period. All measures are null for products not on the menu.
    """
    base_points = col("price").cast("long") * scheme.rate
    bonus_factor = lookup_value(col("product_name"), scheme.bonus, 1)
    welcome_factor = lit(scheme.welcome_factor)
    products = menu.select(
        "product_id",
        lit(1).alias("items"),
        col("price").isNotNull().cast("int").alias("priced_items"),
        col("price").alias("spend"),
        (base_points * bonus_factor).alias("points"),
        (base_points * bonus_factor * welcome_factor).alias("welcome_stacked"),
        (base_points * greatest(bonus_factor, welcome_factor)).alias(
            "welcome_unstacked"
        ),
    )
    priced_df = purchases.join(products, "product_id", "left")
    measures = (
        (col(measure) * _unit_count(purchases)).alias(measure) for measure in _MEASURES
    )
    return priced_df.select("customer_id", "order_date", *measures)


def aggregate_daily_visits(priced_df: DataFrame) -> DataFrame:
    """Sum priced purchases per customer and day, grouping null keys like any other value."""
    return priced_df.groupBy("customer_id", "order_date").agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURES)
    )


def count_purchase_units(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Count ``units`` per customer, day and product, grouping off-menu products under a null ID."""
    menu_ids = menu.select("product_id", col("product_id").alias("known_id"))
    return (
        purchases.join(menu_ids, "product_id", "left")
        .groupBy("customer_id", "order_date", col("known_id").alias("product_id"))
        .agg(count("*").alias("units"))
    )


def customer_spend(priced_df: DataFrame) -> DataFrame:
    """Sum spend per customer from priced purchases or visits."""
    return priced_df.groupBy("customer_id").agg(F.sum("spend").alias("total_revenue"))


def loyalty_points(priced_df: DataFrame) -> DataFrame:
    """Sum points per customer from priced purchases or visits, excluding the welcome offer."""
    return priced_df.groupBy("customer_id").agg(F.sum("points").alias("total_points"))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Count distinct visit dates per customer from purchases or visits."""
    return purchases.groupBy("customer_id").agg(
        count_distinct("order_date").alias("visit_days")
    )


def top_products(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most purchased product names from purchases or units."""
    counts = purchases.groupBy("product_id").agg(
        F.sum(_unit_count(purchases)).alias("purchase_count")
    )
    return get_top_k_names(
        counts.join(menu, "product_id"), "product_name", "purchase_count", k
    )


def customer_favourites(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's most purchased product name from purchases or units, keeping ties."""
    window = Window.partitionBy("customer_id").orderBy(desc("purchase_count"))
    return (
        purchases.join(menu, "product_id")
        .groupBy("customer_id", "product_name")
        .agg(F.sum(_unit_count(purchases)).alias("purchase_count"))
        .withColumn("place", rank().over(window))
        .filter(col("place") == 1)
        .drop("place")
    )


def first_purchases(units: DataFrame, menu: DataFrame) -> DataFrame:
    """Return all menu items each customer bought on their earliest order date."""
    valid_units = units.dropna(subset=["customer_id", "order_date"])
    return _get_first_day_purchases(valid_units, asc("order_date"), menu)


def first_purchase_as_member(
    units: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the products from each member's first visit on or after their join date."""
    member_units = units.join(members, "customer_id").filter(_days_since_joining() >= 0)
    return _get_first_day_purchases(member_units, asc("order_date"), menu).select(
        "customer_id", "product_name"
    )


def last_purchase_before_joining(
    units: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the products from each member's last visit before their join date."""
    pre_member_units = units.join(members, "customer_id").filter(
        _days_since_joining() < 0
    )
    return _get_first_day_purchases(pre_member_units, desc("order_date"), menu).select(
        "customer_id", "product_name"
    )


def spend_before_joining(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Sum each member's menu items and spend before their join date, omitting members with none."""
    return (
        visits.join(members, "customer_id")
        .filter((_days_since_joining() < 0) & (col("items") > 0))
        .groupBy("customer_id")
        .agg(F.sum("items").alias("total_items"), F.sum("spend").alias("total_spent"))
    )


def promo_points(
    visits: DataFrame,
    members: DataFrame,
    end_date: date,
    customer_ids: Collection[str] | None = None,
    welcome_days: int = WELCOME_DAYS,
) -> DataFrame:
    """Sum members' points through ``end_date``, with and without stacking the welcome factor.

    Stacking multiplies the welcome factor by the product bonus. Purchases before the join date
    also earn points. If given, ``customer_ids`` filters the report to those members.
    """
    if customer_ids is not None:
        members = members.filter(col("customer_id").isin(list(customer_ids)))
    return (
        visits.filter((col("order_date") <= end_date) & (col("items") > 0))
        .join(members, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum(_points_earned(welcome_days)).alias("total_points"),
            F.sum(_points_earned(welcome_days, stacked=False)).alias(
                "total_points_unstacked"
            ),
        )
    )


def points_ledger(
    visits: DataFrame, members: DataFrame, welcome_days: int = WELCOME_DAYS
) -> DataFrame:
    """Return each customer's daily points and running balance, including the welcome offer."""
    running_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        visits.dropna(subset=["customer_id", "order_date", "points"])
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            "order_date",
            _points_earned(welcome_days).alias("points_earned"),
        )
        .withColumn("balance", F.sum("points_earned").over(running_window))
    )


def points_balances(
    visits: DataFrame,
    members: DataFrame,
    previous_balances: DataFrame | None = None,
    welcome_days: int = WELCOME_DAYS,
) -> DataFrame:
    """Return each customer's priced item count, total points and latest order date.

    If given, ``previous_balances`` is merged into the totals.
    """
    balance_rows = (
        visits.dropna(subset=["customer_id", "points"])
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            col("priced_items").alias("total_items"),
            _points_earned(welcome_days).alias("total_points"),
            col("order_date").alias("last_order_date"),
        )
    )
    if previous_balances is not None:
        balance_rows = balance_rows.unionByName(previous_balances)
    return balance_rows.groupBy("customer_id").agg(
        F.sum("total_items").alias("total_items"),
        F.sum("total_points").alias("total_points"),
        F.max("last_order_date").alias("last_order_date"),
    )


def membership_effect(
    visits: DataFrame, members: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compare each member's visits and spend in the ``window_days`` before and after joining.

    The join date counts as after. Members with a null join date are excluded.
    """
    is_before = _days_since_joining().between(-window_days, -1)
    is_after = _days_since_joining().between(0, window_days - 1)
    spend_change = col("spend_after") - col("spend_before")
    return (
        members.dropna(subset=["join_date"])
        .join(visits, "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            count_if(is_before).alias("visits_before"),
            count_if(is_after).alias("visits_after"),
            sum_where(is_before, "spend").alias("spend_before"),
            sum_where(is_after, "spend").alias("spend_after"),
        )
        .withColumn(
            "spend_change_percentage", percentage(spend_change, col("spend_before"))
        )
    )


def member_cohort_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Return the percentage of each monthly cohort that buys in its join month and later months."""
    cohort = month_start(col("join_date"))
    month_offset = months_between(month_start(col("order_date")), cohort).cast("int")
    cohort_sizes = members.groupBy(cohort.alias("cohort_month")).agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        purchases.select("customer_id", "order_date")
        .distinct()
        .join(members, "customer_id")
        .filter(_days_since_joining() >= 0)
        .groupBy(
            cohort.alias("cohort_month"), month_offset.alias("months_since_joining")
        )
        .agg(count_distinct("customer_id").alias("active_members"))
    )
    retention = percentage(col("active_members"), col("cohort_size"), precision=5)
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_joining",
        "cohort_size",
        "active_members",
        retention.alias("retention_percentage"),
    )


def miskeyed_cards(
    visits: DataFrame, members: DataFrame, welcome_days: int = WELCOME_DAYS
) -> DataFrame:
    """Sum the points members missed because their ID was entered in lower case or space-padded.

    Missed points are the amount the member's balance would gain, including the welcome offer. All
    other reports treat these unnormalised IDs as separate customers.
    """
    return (
        visits.withColumn("member_id", upper(trim("customer_id")))
        .filter(col("member_id") != col("customer_id"))
        .join(members, "customer_id", "left_anti")
        .join(members.withColumnRenamed("customer_id", "member_id"), "member_id")
        .groupBy("member_id", col("customer_id").alias("keyed_as"))
        .agg(zeroifnull(F.sum(_points_earned(welcome_days))).alias("missed_points"))
    )


def _unit_count(purchases: DataFrame) -> Column:
    """Return purchases per row: ``units`` for :func:`count_purchase_units` output, otherwise 1."""
    return col("units") if "units" in purchases.columns else lit(1)


def _days_since_joining() -> Column:
    return datediff("order_date", "join_date")


def _points_earned(welcome_days: int, stacked: bool = True) -> Column:
    """Return the points earned by a visit. The row must include the customer's ``join_date``.

    If ``stacked`` is false, only the larger of the product bonus and the welcome factor applies.
    """
    in_welcome_period = _days_since_joining().between(0, welcome_days - 1)
    welcome_col = "welcome_stacked" if stacked else "welcome_unstacked"
    return when(in_welcome_period, col(welcome_col)).otherwise(col("points"))


def _get_first_day_purchases(
    units: DataFrame, sort_order: Column, menu: DataFrame
) -> DataFrame:
    """Return one row per menu product unit bought on each customer's first day by ``sort_order``.

    Days are ranked before the menu join, so a first day with only unknown products yields no rows
    rather than falling back to the next day.
    """
    day_rank = rank().over(Window.partitionBy("customer_id").orderBy(sort_order))
    first_day_units = (
        units.withColumn("place", day_rank)
        .filter(col("place") == 1)
        .join(menu, "product_id")
        .select("customer_id", "order_date", "product_id", "product_name", "units")
    )
    return repeat_rows(first_day_units, "units").drop("copy")
