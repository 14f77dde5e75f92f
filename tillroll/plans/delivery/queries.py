"""Analytical queries over the delivery service's raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import duration, low_rating, prep_time, runner_effects
from tillroll.operators import (
    audit,
    baskets,
    estimates,
    ingredients,
    labels,
    orders,
    pickups,
    pricing,
    ratings,
    runners,
)
from tillroll.operators.cleansing import DeliveryRule
from tillroll.operators.pricing import STANDARD_TARIFF, Tariff
from tillroll.plans.feeds import Feeds

# Models train on data before this date and score data on or after it.
TRAINING_CUTOFF = date(2021, 10, 1)


# Orders


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pizzas ordered."""
    return orders.items_ordered(Feeds(spark, data_dir).lines)


def distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders placed."""
    return orders.distinct_orders(Feeds(spark, data_dir).lines)


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of pizzas in one order, delivered or not."""
    return orders.largest_order(Feeds(spark, data_dir).lines)


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of pizzas in one picked-up order."""
    feeds = Feeds(spark, data_dir)
    return orders.largest_delivered_order(feeds.lines, feeds.deliveries)


def delivered_by_product(
    spark: SparkSession, data_dir: str, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Count delivered pizzas by product."""
    feeds = Feeds(spark, data_dir)
    return orders.delivered_by_product(feeds.lines, feeds.deliveries, feeds.names, rule)


def customer_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by customer and product."""
    feeds = Feeds(spark, data_dir)
    return orders.customer_product_mix(feeds.lines, feeds.names)


def customisation_counts(
    spark: SparkSession, data_dir: str, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Count each customer's delivered pizzas with and without customisations."""
    feeds = Feeds(spark, data_dir)
    return orders.customisation_counts(feeds.lines, feeds.deliveries, rule)


def fully_customised_count(
    spark: SparkSession, data_dir: str, rule: DeliveryRule = "ok_strict"
) -> DataFrame:
    """Count delivered pizzas with both exclusions and extras."""
    feeds = Feeds(spark, data_dir)
    return orders.fully_customised_count(feeds.lines, feeds.deliveries, rule)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by hour of day."""
    return orders.volume_by_hour(Feeds(spark, data_dir).lines)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by day of week."""
    return orders.volume_by_weekday(Feeds(spark, data_dir).lines)


def approx_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders and customers, per month and overall."""
    return estimates.approx_monthly_orders(Feeds(spark, data_dir).lines)


def delivery_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the three definitions of a delivered order."""
    feeds = Feeds(spark, data_dir)
    return audit.delivery_status_reconciliation(feeds.lines, feeds.deliveries)


# Runners


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runner sign-ups per seven-day period of the year."""
    return runners.weekly_signups(Feeds(spark, data_dir).runners)


def deliveries_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each runner's successful deliveries under the strict and lenient rules."""
    return runners.deliveries_by_runner(Feeds(spark, data_dir).deliveries)


def runner_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each runner's assignments that were not cancelled."""
    return runners.runner_success_rate(Feeds(spark, data_dir).deliveries)


def pickup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's mean minutes from order to pickup, per pizza and per trip."""
    feeds = Feeds(spark, data_dir)
    return runners.pickup_latency(feeds.lines, feeds.deliveries)


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean preparation time by order size."""
    feeds = Feeds(spark, data_dir)
    return runners.prep_time_by_order_size(feeds.lines, feeds.deliveries)


def customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean delivery distance, per pizza and per trip."""
    feeds = Feeds(spark, data_dir)
    return runners.customer_distance(feeds.lines, feeds.deliveries)


def duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in minutes between the longest and shortest ride."""
    return runners.duration_spread(Feeds(spark, data_dir).deliveries)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed of each delivery."""
    return runners.delivery_speed(Feeds(spark, data_dir).deliveries)


def runner_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's monthly speed and its change over time."""
    return runners.runner_speed_trend(Feeds(spark, data_dir).deliveries)


def runner_scorecard(
    spark: SparkSession, data_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the workload, distance, pay and mean rating of every registered runner."""
    feeds = Feeds(spark, data_dir)
    return runners.runner_scorecard(
        feeds.runners, feeds.deliveries, feeds.ratings, tariff
    )


def rating_comment_terms(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Return the unigrams and bigrams in customer comments, with rating statistics for each."""
    return ratings.rating_comment_terms(Feeds(spark, data_dir).ratings, min_reviews)


def peak_rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per day, for runner capacity planning."""
    return pickups.peak_rides_in_progress(Feeds(spark, data_dir).deliveries)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of ride duration (typical and tail) by hour of day."""
    return estimates.approx_duration_quantiles(Feeds(spark, data_dir).deliveries)


# Kitchen


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pizza's recipe as a sorted list of topping names."""
    feeds = Feeds(spark, data_dir)
    return ingredients.standard_ingredients(feeds.names, feeds.recipes, feeds.toppings)


def top_extras(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the most frequently added toppings."""
    feeds = Feeds(spark, data_dir)
    return ingredients.top_extras(feeds.lines, feeds.toppings, k)


def top_exclusions(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the most frequently excluded toppings."""
    feeds = Feeds(spark, data_dir)
    return ingredients.top_exclusions(feeds.lines, feeds.toppings, k)


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label for each pizza type in each order, listing exclusions and extras."""
    feeds = Feeds(spark, data_dir)
    return labels.order_labels(feeds.lines, feeds.names, feeds.toppings)


def line_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a kitchen label for each order line."""
    feeds = Feeds(spark, data_dir)
    return labels.line_labels(feeds.lines, feeds.names, feeds.toppings)


def order_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recipe toppings for each pizza type in each order, marking double portions."""
    feeds = Feeds(spark, data_dir)
    return labels.order_ingredient_lists(
        feeds.lines, feeds.names, feeds.recipes, feeds.toppings
    )


def line_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all toppings, with quantities, for each order line."""
    feeds = Feeds(spark, data_dir)
    return labels.line_ingredient_lists(
        feeds.lines, feeds.names, feeds.recipes, feeds.toppings
    )


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count toppings on picked-up pizzas as recipe totals plus all extras minus all exclusions."""
    feeds = Feeds(spark, data_dir)
    return ingredients.ingredient_usage(
        feeds.lines, feeds.deliveries, feeds.recipes, feeds.toppings
    )


def ingredient_usage_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count toppings actually used on picked-up pizzas, applying exclusions per order line."""
    feeds = Feeds(spark, data_dir)
    return ingredients.ingredient_usage_by_line(
        feeds.lines, feeds.deliveries, feeds.recipes, feeds.toppings
    )


def weekly_ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly portions of each topping, with a rolling four-week total for purchasing."""
    feeds = Feeds(spark, data_dir)
    return ingredients.weekly_ingredient_demand(
        feeds.lines, feeds.deliveries, feeds.recipes, feeds.toppings
    )


def frequent_extra_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find all frequent itemsets of extra toppings."""
    feeds = Feeds(spark, data_dir)
    return baskets.frequent_extra_sets(feeds.lines, feeds.toppings, min_share)


def approx_frequent_customisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent pizza customisations, as candidates for new menu items."""
    return estimates.approx_frequent_customisations(
        Feeds(spark, data_dir).customer_orders
    )


# Revenue and profit


def base_revenue(
    spark: SparkSession, data_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return revenue from picked-up pizzas at list prices."""
    return pricing.base_revenue(
        _compute_financial_totals(Feeds(spark, data_dir), tariff)
    )


def revenue_with_extras(
    spark: SparkSession, data_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return revenue from picked-up pizzas, including a fee for every extra."""
    return pricing.revenue_with_extras(
        _compute_financial_totals(Feeds(spark, data_dir), tariff)
    )


def delivery_profit(
    spark: SparkSession, data_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return revenue at list prices and profit after per-kilometre runner pay."""
    return pricing.delivery_profit(
        _compute_financial_totals(Feeds(spark, data_dir), tariff)
    )


def daily_delivery_profit(
    spark: SparkSession, data_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return daily profit and its running total."""
    feeds = Feeds(spark, data_dir)
    return pricing.daily_delivery_profit(
        feeds.lines, feeds.deliveries, feeds.names, tariff
    )


def _compute_financial_totals(feeds: Feeds, tariff: Tariff) -> DataFrame:
    return pricing.compute_financial_totals(
        feeds.lines, feeds.deliveries, feeds.names, tariff
    )


# Models


def prep_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of preparation time on the number of pizzas."""
    feeds = Feeds(spark, data_dir)
    return prep_time.prep_time_regression(feeds.lines, feeds.deliveries)


def adjusted_runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runner ratings adjusted for customer rating bias."""
    feeds = Feeds(spark, data_dir)
    return runner_effects.adjusted_runner_ratings(
        feeds.lines, feeds.deliveries, feeds.ratings
    )


def delivery_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual durations in minutes for rides on or after ``cutoff``."""
    return duration.delivery_duration_model(Feeds(spark, data_dir).deliveries, cutoff)


def low_rating_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the risk of a low rating for rated orders on or after ``cutoff``."""
    feeds = Feeds(spark, data_dir)
    return low_rating.low_rating_model(
        feeds.lines, feeds.deliveries, feeds.ratings, cutoff
    )
