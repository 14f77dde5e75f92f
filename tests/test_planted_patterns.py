"""Test that each model recovers a known pattern from small synthetic datasets with edge cases."""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from tests.support import append_parquet_files, assert_same_rows, sorted_rows
from tillroll.plans.delivery import queries as delivery
from tillroll.plans.loyalty import queries as loyalty

SUMMER = datetime(2021, 6, 1)
WINTER = datetime(2021, 12, 1)


def make_order_line(
    order_id: int, order_time: datetime | None, customer_id: int | None = 1
) -> tuple:
    return (order_id, customer_id, 1, None, None, order_time)


def make_delivery_row(
    order_id: int,
    runner_id: int | None,
    pickup_time: object,
    km: object,
    minutes: object,
):
    return (order_id, runner_id, str(pickup_time), f"{km}km", f"{minutes} mins", None)


@pytest.mark.parametrize("base", [5.0, 3_000_000.1])
def test_prep_time_regression_recovers_linear_relationship(spark, tmp_path, base):
    sizes = range(1, 5)
    lines = [make_order_line(size, SUMMER) for size in sizes for _ in range(size)]
    trips = [
        make_delivery_row(size, 1, SUMMER + timedelta(minutes=base + 3 * size), 1, 1)
        for size in sizes
    ]
    tables = {
        "customer_orders": [*lines, make_order_line(9, None)],
        "runner_orders": [
            *trips,
            trips[0],
            make_delivery_row(9, 1, SUMMER, 1, 1),
            make_delivery_row(1, 1, "soon", 1, 1),
        ],
    }
    regression_df = delivery.prep_time_regression(
        spark, append_parquet_files(tmp_path, tables)
    )
    assert_same_rows(regression_df, [(5, 3.0, base, 1.0)])


@pytest.mark.parametrize(
    ("sizes", "waits", "expected"),
    [
        ((3, 3, 3), (1, 2, 7), (None, None, None)),
        ((1, 2, 3), (0.1, 0.1, 0.1), (0.0, 0.1, None)),
    ],
)
def test_zero_variance_gives_null_fit_or_correlation(
    spark, tmp_path, sizes, waits, expected
):
    trips = [
        make_delivery_row(n, 1, SUMMER + timedelta(minutes=wait), 1, 1)
        for n, wait in enumerate(waits)
    ]
    tables = {
        "customer_orders": [
            make_order_line(n, SUMMER)
            for n, size in enumerate(sizes)
            for _ in range(size)
        ],
        "runner_orders": trips + [trips[0]] * 4,
    }
    regression_df = delivery.prep_time_regression(
        spark, append_parquet_files(tmp_path, tables)
    )
    assert_same_rows(regression_df, [(7, *expected)])


def test_duration_model_recovers_distance_rush_hour_and_runner_effects(spark, tmp_path):
    def make_trip(day: datetime, runner_id: int | None, hour: int, km: int) -> tuple:
        minutes = (
            3 * (1 + km) * {1: 0.8, 2: 1.25}.get(runner_id, 1) * {18: 1.5}.get(hour, 1)
        )
        return make_delivery_row(0, runner_id, day + timedelta(hours=hour), km, minutes)

    training_rows = [
        make_trip(SUMMER, r, hour, km)
        for r in (1, 2)
        for hour in (10, 18)
        for km in range(1, 9)
    ]
    holdout_rows = [
        make_trip(WINTER, r, hour, 4) for r in (1, 2, 99, None) for hour in (10, 18)
    ]
    invalid_rows = [
        make_delivery_row(0, 1, WINTER, 0, 5),
        make_delivery_row(0, 1, SUMMER, 5, "ages"),
        make_delivery_row(0, 1, "soon", 5, 500),
    ]
    data_dir = append_parquet_files(
        tmp_path, {"runner_orders": training_rows * 10 + holdout_rows + invalid_rows}
    )
    predictions = delivery.delivery_duration_model(spark, data_dir).collect()
    assert len(predictions) == len(holdout_rows)
    for row in predictions:
        assert row.predicted_minutes == pytest.approx(
            float(row.actual_minutes), rel=0.01
        )


def test_slow_deliveries_have_higher_low_rating_risk(spark, tmp_path):
    rng = Random(0)
    durations = {order_id: rng.randint(5, 60) for order_id in range(300)}
    order_times = {
        order_id: SUMMER if order_id < 200 else WINTER for order_id in durations
    }
    undispatched_id = 999
    tables = {
        "customer_orders": [
            *(make_order_line(n, order_times[n]) for n in durations),
            make_order_line(undispatched_id, WINTER),
        ],
        "runner_orders": [
            make_delivery_row(n, 1, order_times[n], 3, minutes)
            for n, minutes in durations.items()
        ],
        "rating_feed": [
            *(
                (n, 1 if minutes > 40 else 5, None, None)
                for n, minutes in durations.items()
            ),
            *((n, 0, None, None) for n in durations),
            (undispatched_id, 4, None, None),
        ],
    }
    predictions = sorted_rows(
        delivery.low_rating_model(spark, append_parquet_files(tmp_path, tables))
    )
    assert [order_id for order_id, _, _ in predictions] == [
        *range(200, 300),
        undispatched_id,
    ]
    low_rated_risks = [risk for _, rated_low, risk in predictions[:-1] if rated_low]
    other_risks = [risk for _, rated_low, risk in predictions[:-1] if not rated_low]
    assert min(low_rated_risks) > max(other_risks)


def test_adjusted_runner_ratings_correct_for_customer_bias(spark, tmp_path):
    strict_rater = 1
    lenient_rater = 2
    good_runner = 10
    poor_runner = 20
    average_runner = 30
    ratings = {
        (average_runner, strict_rater): 2,
        (average_runner, lenient_rater): 5,
        (good_runner, strict_rater): 3,
        (poor_runner, lenient_rater): 4,
    }
    orders = list(
        enumerate([*ratings] * 200 + [(good_runner, None), (None, lenient_rater)])
    )
    tables = {
        "customer_orders": [
            make_order_line(n, None, customer) for n, (_, customer) in orders
        ],
        "runner_orders": [
            make_delivery_row(n, runner, SUMMER, 1, 1) for n, (runner, _) in orders
        ],
        "rating_feed": [(n, ratings.get(pair, 1), None, None) for n, pair in orders],
    }
    good_row, poor_row, _ = sorted(
        delivery.adjusted_runner_ratings(
            spark, append_parquet_files(tmp_path, tables)
        ).collect()
    )
    assert (good_row[:3], poor_row[:3]) == (
        (good_runner, 200, 3.0),
        (poor_runner, 200, 4.0),
    )
    assert good_row.adjusted_rating > poor_row.adjusted_rating


def test_segmentation_recovers_five_customer_profiles(spark, tmp_path):
    # Each profile is (visits, units per visit, days since the last visit).
    profiles = [(1, 1, 0), (1, 1, 300), (30, 1, 0), (30, 1, 200), (1, 200, 15)]
    purchases = [
        (f"{profile_id}-{i}", date(2021, 6, 30) - timedelta(days_since_last + visit), 1)
        for profile_id, (visits, units, days_since_last) in enumerate(profiles)
        for i in range(8)
        for visit in range(visits)
        for _ in range(units)
    ]
    invalid_rows = [
        (None, date(2022, 1, 1), 1),
        ("0-0", None, 1),
        ("refund", date(2022, 1, 1), 2),
    ]
    tables = {
        "menu": [(1, "tea", 3), (2, "refund", -3)],
        "purchases": purchases + invalid_rows,
    }
    segments = loyalty.customer_segments(
        spark, append_parquet_files(tmp_path, tables)
    ).collect()
    assignments = {(row.customer_id[0], row.segment) for row in segments}
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(profiles)
    )


def test_recommends_unpurchased_product_from_preferred_group(spark, tmp_path):
    product_groups = {"sweet": [1, 2, 3, 4], "savoury": [5, 6, 7, 8]}
    day = date(2021, 1, 1)
    purchases = [
        (f"{unpurchased}-{group}-{i}", day, product)
        for group, products in product_groups.items()
        for i in range(30 if group == "sweet" else 5)
        for unpurchased in products
        for product in products
        if product != unpurchased
    ]
    invalid_rows = [(None, day, 1), ("no menu item", day, 99), ("no date", None, 1)]
    tables = {
        "menu": [(n, None, None) for n in range(1, 10)],
        "purchases": purchases + invalid_rows,
    }
    recommendations_df = loyalty.product_recommendations(
        spark, append_parquet_files(tmp_path, tables)
    )
    expected = {(customer, 1, int(customer[0])) for customer, _, _ in purchases}
    assert sorted_rows(recommendations_df.filter("suggestion_rank = 1")) == sorted_rows(
        expected
    )


def test_recommendations_cover_long_tail_products(spark, tmp_path):
    # There are 700 groups of three co-purchased products; the first 400 have twice as many buyers.
    purchases = [
        (f"{unpurchased} {i}", date(2021, 1, 1), product)
        for unpurchased in range(2100)
        for i in range(2 if unpurchased < 1200 else 1)
        for product in range(unpurchased // 3 * 3, unpurchased // 3 * 3 + 3)
        if product != unpurchased
    ]
    tables = {"menu": [(n, None, None) for n in range(2100)], "purchases": purchases}
    recommendations_df = loyalty.product_recommendations(
        spark, append_parquet_files(tmp_path, tables)
    )
    expected = {(customer, 1, int(customer.split()[0])) for customer, _, _ in purchases}
    assert sorted_rows(recommendations_df.filter("suggestion_rank = 1")) == sorted_rows(
        expected
    )
