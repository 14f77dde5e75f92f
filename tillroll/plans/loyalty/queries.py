"""Customer analytics queries over the loyalty scheme's raw tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import lapse, recommendations, segments
from tillroll.operators import baskets, loyalty
from tillroll.operators.loyalty import STANDARD_SCHEME, PointsScheme
from tillroll.plans.feeds import Feeds

# The last day of the promotion, and the first day of the holdout period excluded from training.
PROMOTION_END = date(2021, 1, 31)
HISTORY_CUTOFF = date(2021, 5, 1)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend."""
    return loyalty.customer_spend(Feeds(spark, data_dir).priced_purchases)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct visit days."""
    return loyalty.visit_days(Feeds(spark, data_dir).purchases)


def loyalty_points(
    spark: SparkSession, data_dir: str, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return each customer's points, excluding the welcome offer."""
    return loyalty.loyalty_points(Feeds(spark, data_dir, scheme).priced_purchases)


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each customer bought on their first purchase date."""
    feeds = Feeds(spark, data_dir)
    return loyalty.first_purchases(feeds.units, feeds.menu)


def top_products(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the most purchased menu items."""
    feeds = Feeds(spark, data_dir)
    return loyalty.top_products(feeds.purchases, feeds.menu, k)


def customer_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased items."""
    feeds = Feeds(spark, data_dir)
    return loyalty.customer_favourites(feeds.purchases, feeds.menu)


def first_purchase_as_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's first purchase on or after their join date."""
    feeds = Feeds(spark, data_dir)
    return loyalty.first_purchase_as_member(feeds.units, feeds.menu, feeds.members)


def last_purchase_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's last purchase before their join date."""
    feeds = Feeds(spark, data_dir)
    return loyalty.last_purchase_before_joining(feeds.units, feeds.menu, feeds.members)


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's item count and total spend before their join date."""
    feeds = Feeds(spark, data_dir)
    return loyalty.spend_before_joining(feeds.visits, feeds.members)


def promo_points(
    spark: SparkSession,
    data_dir: str,
    until: date = PROMOTION_END,
    scheme: PointsScheme = STANDARD_SCHEME,
    customers: Sequence[str] | None = None,
) -> DataFrame:
    """Return members' points when the promotion ends, with double points in their first week."""
    feeds = Feeds(spark, data_dir, scheme)
    return loyalty.promo_points(feeds.visits, feeds.members, until, customers)


def points_ledger(
    spark: SparkSession, data_dir: str, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return each customer's daily points ledger with a running balance."""
    feeds = Feeds(spark, data_dir, scheme)
    return loyalty.points_ledger(feeds.visits, feeds.members)


def membership_effect(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Compare each member's visits and spend over ``days`` days before and after joining."""
    feeds = Feeds(spark, data_dir)
    return loyalty.membership_effect(feeds.visits, feeds.members, days)


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly sign-up cohort that makes a purchase in later months."""
    feeds = Feeds(spark, data_dir)
    return loyalty.member_cohort_retention(feeds.purchases, feeds.members)


def miskeyed_cards(
    spark: SparkSession, data_dir: str, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return the points not credited to members because their card number was mistyped."""
    feeds = Feeds(spark, data_dir, scheme)
    return loyalty.miskeyed_cards(feeds.visits, feeds.members)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return menu items bought in the same visit, with their lift."""
    feeds = Feeds(spark, data_dir)
    return baskets.products_bought_together(feeds.purchases, feeds.menu)


def customer_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster customers by spend, visit days and recency."""
    return segments.customer_segments(Feeds(spark, data_dir).priced_purchases, k)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF
) -> DataFrame:
    """Recommend three unpurchased items per customer, based on purchases before ``cutoff``."""
    feeds = Feeds(spark, data_dir)
    return recommendations.product_recommendations(feeds.purchases, feeds.menu, cutoff)


def customer_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_CUTOFF, days: int = 60
) -> DataFrame:
    """Predict each customer's churn risk after ``cutoff``, training on purchases before it."""
    return lapse.customer_lapse_model(Feeds(spark, data_dir).purchases, cutoff, days)
