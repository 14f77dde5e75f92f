"""Test the delivery operators on four orders with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode

from tests.support import append_parquet_files, assert_same_rows, sorted_rows
from tillroll.operators import (
    audit,
    ingredients,
    labels,
    orders,
    pricing,
    ratings,
    runners,
)
from tillroll.operators.cleansing import clean_deliveries, clean_order_lines
from tillroll.operators.pickups import peak_rides_in_progress
from tillroll.plans.feeds import Feeds


def feb_datetime(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2021, 2, day, hour, minute)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Feeds:
    tables = {
        "pizza_names": [(1, "Meatlovers"), (2, "Vegetarian")],
        "pizza_recipes": [(1, "1, 2, 3"), (2, "3, 4, 5")],
        "pizza_toppings": [
            (1, "Anise"),
            (2, "Bean"),
            (3, "Curd"),
            (4, "Dill"),
            (5, "Egg"),
        ],
        "runners": [
            (1, date(2021, 1, 1)),
            (2, date(2021, 1, 7)),
            (3, date(2021, 1, 8)),
        ],
        "rating_feed": [
            (1, 5, None, feb_datetime(1, 19)),
            (3, 2, None, feb_datetime(5, 20)),
        ],
        "customer_orders": [
            (1, 11, 1, "", None, feb_datetime(1, 18)),
            (
                1,
                11,
                1,
                "3",
                "1, 4",
                feb_datetime(1, 18),
            ),  # one extra is in the recipe, one is not
            (
                2,
                12,
                2,
                "null",
                "1",
                feb_datetime(2, 23, 50),
            ),  # picked up after midnight
            (
                3,
                11,
                2,
                "2",
                "",
                feb_datetime(5, 18, 30),
            ),  # excludes a topping not in the recipe
            (
                4,
                13,
                1,
                "3",
                "null",
                feb_datetime(5, 12),
            ),  # the largest order, cancelled
            (4, 13, 1, "3", "null", feb_datetime(5, 12)),
            (4, 13, 2, None, None, feb_datetime(5, 12)),
        ],
        "runner_orders": [
            (1, 1, "2021-02-01 18:20:00", "10km", "30 minutes", ""),
            (2, 1, "2021-02-03 00:00:30", "7.5 km", "15mins", "null"),
            (3, 2, "2021-02-05 18:42:00", "4", "20 minute", None),
            (4, 2, "null", "null", "null", "cancelled"),
        ],
    }
    return Feeds(spark, append_parquet_files(tmp_path_factory.mktemp("shop"), tables))


def test_delivery_status_flags_and_reconciliation(shop):
    assert sorted_rows(shop.deliveries.drop("runner_id", "pickup_time")) == [
        (1, 10, 30, True, True, True),
        (2, 7.5, 15, False, True, True),
        (3, 4, 20, True, True, True),
        (4, None, None, False, False, False),
    ]
    assert sorted_rows(
        audit.delivery_status_reconciliation(shop.lines, shop.deliveries)
    ) == [
        (False, False, False, 1, 1, 3),
        (False, True, True, 1, 1, 1),
        (True, True, True, 2, 2, 3),
    ]


def test_order_counts(shop):
    assert sorted_rows(orders.items_ordered(shop.lines)) == [(7,)]
    assert sorted_rows(orders.distinct_orders(shop.lines)) == [(4,)]
    assert sorted_rows(orders.largest_order(shop.lines)) == [(3,)]
    assert sorted_rows(orders.largest_delivered_order(shop.lines, shop.deliveries)) == [
        (2,)
    ]
    assert sorted_rows(orders.fully_customised_count(shop.lines, shop.deliveries)) == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("rule", "vegetarian", "customers"),
    [("ok_strict", 1, [(11, 2, 1)]), ("ok_lenient", 2, [(11, 2, 1), (12, 1, 0)])],
)
def test_delivery_rule_is_configurable(shop, rule, vegetarian, customers):
    delivered = orders.delivered_by_product(
        shop.lines, shop.deliveries, shop.names, rule
    )
    assert sorted_rows(delivered) == [
        (1, "Meatlovers", 2),
        (2, "Vegetarian", vegetarian),
    ]
    assert (
        sorted_rows(orders.customisation_counts(shop.lines, shop.deliveries, rule))
        == customers
    )


def test_volume_reports_are_sorted(shop):
    assert orders.volume_by_hour(shop.lines).collect() == [(12, 3), (18, 3), (23, 1)]
    weekday_counts = orders.volume_by_weekday(shop.lines).collect()
    assert weekday_counts == [("Friday   ", 4), ("Monday   ", 2), ("Tuesday  ", 1)]
    assert runners.weekly_signups(shop.runners).collect() == [("01", 2), ("02", 1)]


def test_averages_per_pizza_and_per_trip(shop):
    latency = runners.pickup_latency(shop.lines, shop.deliveries)
    assert_same_rows(latency, [(1, 50.5 / 3, 15.25), (2, 12.0, 12.0)])
    distance = runners.customer_distance(shop.lines, shop.deliveries)
    assert sorted_rows(distance) == [(11, 8, 7), (12, 7.5, 7.5)]
    prep_time = runners.prep_time_by_order_size(shop.lines, shop.deliveries)
    assert prep_time.collect() == [(1, 11.25), (2, 20.0)]


def test_runner_metrics(shop):
    assert sorted_rows(runners.deliveries_by_runner(shop.deliveries)) == [
        (1, 1, 2),
        (2, 1, 1),
    ]
    assert sorted_rows(runners.runner_success_rate(shop.deliveries)) == [
        (1, 100),
        (2, 50),
    ]
    assert sorted_rows(runners.duration_spread(shop.deliveries)) == [(15,)]
    assert sorted_rows(runners.delivery_speed(shop.deliveries)) == [
        (1, 1, 20),
        (1, 2, 30),
        (2, 3, 12),
    ]
    assert sorted_rows(
        runners.runner_scorecard(shop.runners, shop.deliveries, shop.ratings)
    ) == [
        (1, 2, 2, 2, 17.5, 5.25, 1, 5),
        (2, 2, 1, 1, 4, Decimal("1.2"), 1, 2),
        (3, 0, 0, 0, 0, 0, 0, None),
    ]


def test_standard_ingredients_and_top_customisations(shop):
    assert sorted_rows(
        ingredients.standard_ingredients(shop.names, shop.recipes, shop.toppings)
    ) == [
        ("Meatlovers", "Anise, Bean, Curd"),
        ("Vegetarian", "Curd, Dill, Egg"),
    ]
    extras = ingredients.top_extras(shop.lines, shop.toppings, k=5)
    assert extras.collect() == [("Anise", 2), ("Dill", 1)]
    assert ingredients.top_exclusions(shop.lines, shop.toppings).collect() == [
        ("Curd", 3)
    ]


def test_labels_per_order_and_per_line(shop):
    expected_per_order = [
        (1, "Meatlovers - Exclude Curd - Extra Anise, Dill"),
        (2, "Vegetarian - Extra Anise"),
        (3, "Vegetarian - Exclude Bean"),
        (4, "Meatlovers - Exclude Curd"),
        (4, "Vegetarian"),
    ]
    assert (
        sorted_rows(labels.order_labels(shop.lines, shop.names, shop.toppings))
        == expected_per_order
    )
    expected_per_line = sorted_rows(
        [*expected_per_order, (1, "Meatlovers"), (4, "Meatlovers - Exclude Curd")]
    )
    assert (
        sorted_rows(labels.line_labels(shop.lines, shop.names, shop.toppings))
        == expected_per_line
    )


def test_ingredient_lists_per_order_and_per_line(shop):
    tables = shop.lines, shop.names, shop.recipes, shop.toppings
    assert sorted_rows(labels.order_ingredient_lists(*tables)) == [
        (1, "Meatlovers: 2xAnise, Anise, Bean, Bean, Curd"),
        (2, "Vegetarian: Curd, Dill, Egg"),
        (3, "Vegetarian: Curd, Dill, Egg"),
        (4, "Meatlovers: Anise, Anise, Bean, Bean"),
        (4, "Vegetarian: Curd, Dill, Egg"),
    ]
    assert sorted_rows(labels.line_ingredient_lists(*tables)) == [
        (1, "Meatlovers: 2xAnise, Bean, Dill"),
        (1, "Meatlovers: Anise, Bean, Curd"),
        (2, "Vegetarian: Anise, Curd, Dill, Egg"),
        (3, "Vegetarian: Curd, Dill, Egg"),
        (4, "Meatlovers: Anise, Bean"),
        (4, "Meatlovers: Anise, Bean"),
        (4, "Vegetarian: Curd, Dill, Egg"),
    ]


def test_exclusions_apply_across_lines_only_in_overall_usage(shop):
    tables = shop.lines, shop.deliveries, shop.recipes, shop.toppings
    most_used = [("Anise", 4), ("Curd", 3), ("Dill", 3)]
    overall = ingredients.ingredient_usage(*tables).collect()
    assert overall == [*most_used, ("Egg", 2), ("Bean", 1)]
    by_line = ingredients.ingredient_usage_by_line(*tables).collect()
    assert by_line == [*most_used, ("Bean", 2), ("Egg", 2)]


def test_overall_usage_matches_except_all(spark, odd_dir):
    feeds = Feeds(spark, odd_dir)
    pizzas = feeds.lines.join(feeds.deliveries.filter("picked_up"), "order_id")
    pizzas = pizzas.join(ingredients.parse_recipes(feeds.recipes), "pizza_id", "left")
    recipe, extras, exclusions = (
        pizzas.select(explode(name).alias("entry"))
        for name in ("recipe", "extras", "exclusions")
    )
    used_toppings = recipe.union(extras).exceptAll(exclusions)
    grouped = used_toppings.join(
        ingredients.add_topping_entry(feeds.toppings), "entry"
    ).groupBy("topping_name")
    usage = ingredients.ingredient_usage(
        feeds.lines, feeds.deliveries, feeds.recipes, feeds.toppings
    )
    assert sorted_rows(usage) == sorted_rows(grouped.count())


def test_runner_pay_is_counted_once_per_trip(shop):
    totals = pricing.compute_financial_totals(shop.lines, shop.deliveries, shop.names)
    assert sorted_rows(pricing.base_revenue(totals)) == [(44,)]
    assert sorted_rows(pricing.revenue_with_extras(totals)) == [(47,)]
    assert sorted_rows(pricing.delivery_profit(totals)) == [
        (44, Decimal("6.45"), Decimal("37.55"))
    ]


def test_daily_profit_with_custom_tariff(shop):
    tariff = pricing.Tariff(prices={"Vegetarian": 20}, extra_fee=3, per_km=Decimal(2))
    assert sorted_rows(
        pricing.daily_delivery_profit(shop.lines, shop.deliveries, shop.names, tariff)
    ) == [
        (date(2021, 2, 1), 1, 6, 20, -14, -14),
        (date(2021, 2, 3), 1, 23, 15, 8, -6),
        (date(2021, 2, 5), 1, 20, 8, 12, 6),
    ]


def test_delivery_report_keeps_unrated_orders(shop):
    report = ratings.delivery_report(shop.lines, shop.deliveries, shop.ratings)
    assert sorted_rows(report.drop("order_time", "pickup_time")) == [
        (11, 1, 1, 5, 20, 30, 20, 2),
        (11, 3, 2, 2, 12, 20, 12, 1),
        (12, 2, 1, None, 10.5, 15, 30, 1),
    ]


def test_product_mix_includes_cancelled_orders(shop):
    assert sorted_rows(orders.customer_product_mix(shop.lines, shop.names)) == [
        (11, "Meatlovers", 2),
        (11, "Vegetarian", 1),
        (12, "Vegetarian", 1),
        (13, "Meatlovers", 2),
        (13, "Vegetarian", 1),
    ]


def test_ride_overlap_spans_midnight_and_excludes_end_time(raw):
    rides = [
        ("01 23:50", 30),
        ("02 00:05", 5),
        ("02 00:10", 20),
        ("02 00:15", 1),
        ("02 00:15", 0),
    ]
    rows = [
        (1, 1, f"2021-02-{time}:00", None, str(minutes), None)
        for time, minutes in rides
    ]
    assert sorted_rows(
        peak_rides_in_progress(clean_deliveries(raw("runner_orders", rows)))
    ) == [
        (date(2021, 2, 1), 1, 1, feb_datetime(1, 23, 50)),
        (date(2021, 2, 2), 3, 3, feb_datetime(2, 0, 15)),
    ]


def test_speed_trend_uses_monthly_totals_and_previous_active_month(raw):
    rides = [
        ("01", "10", "30"),
        ("01", "2", "10"),
        ("01", "50", "0"),
        ("03", "10", "20"),
    ]
    rows = [
        (1, 1, f"2021-{month}-09 12:00:00", km, minutes, None)
        for month, km, minutes in rides
    ]
    assert sorted_rows(
        runners.runner_speed_trend(clean_deliveries(raw("runner_orders", rows)))
    ) == [
        (1, date(2021, 3, 1), 1, 30, 12),
        (1, date(2021, 1, 1), 2, 18, None),
    ]


def test_rolling_demand_sums_four_calendar_weeks(shop, raw):
    order_times = [
        feb_datetime(1, 12),
        feb_datetime(7, 23),
        feb_datetime(22, 12),
        datetime(2021, 3, 1),
    ]
    lines = clean_order_lines(
        raw("customer_orders", [(1, 1, 1, "2, 3", "1", ts) for ts in order_times])
    )
    duplicated_deliveries = shop.deliveries.union(shop.deliveries)
    lookup_tables = shop.recipes, shop.toppings
    demand = ingredients.weekly_ingredient_demand(
        lines, duplicated_deliveries, *lookup_tables
    )
    assert sorted_rows(demand) == [
        (date(2021, 2, 1), 1, 4, 4),
        (date(2021, 2, 22), 1, 2, 6),
        (date(2021, 3, 1), 1, 2, 4),
    ]


def test_comment_terms_count_each_review_once(raw):
    # These comments are synthetic test data.
    duplicate_review = (1, 1, "COLD, cold!\nΟΔΟΣ", None)
    other_reviews = [
        (2, 4, "cold οδος", None),
        (3, 9, "cold", None),
        (4, 2, "null", None),
    ]
    terms = ratings.rating_comment_terms(
        raw("rating_feed", [duplicate_review, duplicate_review, *other_reviews]),
        min_reviews=1,
    )
    assert sorted_rows(terms) == [
        ("cold", 2, 1, 2.5),
        ("cold cold", 1, 1, 1),
        ("cold οδος", 2, 1, 2.5),
        ("οδος", 2, 1, 2.5),
    ]
