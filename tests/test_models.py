"""Test the models for holdout accuracy, data leakage, and handling of edge cases and sparse data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    append_parquet_files,
    assert_same_rows,
    sorted_rows,
    connect_duckdb,
    sample_dir,
)
from tillroll.crosscheck import duckdb_sql
from tillroll.models import (
    duration,
    forecast,
    lapse,
    low_rating,
    recommendations,
    runner_effects,
)
from tillroll.plans.delivery import queries as delivery
from tillroll.plans.feeds import Feeds
from tillroll.plans.loyalty import queries as loyalty
from tillroll.plans.sales import queries as sales

DELIVERIES_SQL = f"({duckdb_sql('clean_deliveries')})"
TRIPS_SQL = (
    f"(SELECT * FROM {DELIVERIES_SQL} WHERE distance_km > 0 AND duration_min > 0)"
)
PURCHASES_SQL = "(SELECT * FROM purchases JOIN menu USING (product_id) WHERE customer_id IS NOT NULL)"


@pytest.fixture(params=["sf0.1", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    name = request.param
    return sample_dir(name) if name.startswith("sf") else request.getfixturevalue(name)


@pytest.fixture
def realistic(data_dir) -> bool:
    """Return whether the dataset has enough signal to check model accuracy."""
    return data_dir == sample_dir("sf0.1")


@pytest.fixture
def feeds(spark) -> Feeds:
    return Feeds(spark, sample_dir("sf0.001"))


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_duration_model_beats_median_baseline(spark, data_dir, realistic):
    predictions = to_pandas(delivery.delivery_duration_model(spark, data_dir))
    conn = connect_duckdb(data_dir)
    holdout = conn.sql(
        f"SELECT order_id, distance_km, duration_min FROM {TRIPS_SQL} WHERE pickup_time >= '2021-10-01'"
    )
    observed = predictions[["order_id", "distance_km", "actual_minutes"]]
    assert sorted_rows(observed.values) == sorted_rows(holdout.fetchall())
    assert all(0 < minutes < np.inf for minutes in predictions.predicted_minutes)
    if realistic:
        median_sql = f"SELECT median(duration_min) FROM {TRIPS_SQL} WHERE pickup_time < '2021-10-01'"
        median = float(conn.sql(median_sql).fetchall()[0][0])
        actual = predictions.actual_minutes.map(float)
        assert (
            abs(actual - predictions.predicted_minutes).mean()
            < 0.4 * abs(actual - median).mean()
        )


def test_duration_model_ignores_holdout_durations(feeds):
    cutoff = delivery.TRAINING_CUTOFF
    is_holdout = col("pickup_time").cast("date") >= cutoff
    inflated_duration = col("duration_min") * when(is_holdout, 3).otherwise(1)
    original_df, perturbed_df = (
        duration.delivery_duration_model(df, cutoff).drop("actual_minutes")
        for df in (
            feeds.deliveries,
            feeds.deliveries.withColumn("duration_min", inflated_duration),
        )
    )
    assert_same_rows(original_df, perturbed_df.collect())


def test_low_rating_model_auc_and_calibration(spark, data_dir, realistic):
    predictions = to_pandas(delivery.low_rating_model(spark, data_dir))
    holdout = connect_duckdb(data_dir).sql(
        "SELECT order_id, min(rating) <= 2 FROM customer_orders JOIN rating_feed USING (order_id) "
        "WHERE rating BETWEEN 1 AND 5 GROUP BY 1 HAVING min(order_time) >= '2021-10-01'"
    )
    assert sorted_rows(predictions[["order_id", "rated_low"]].values) == sorted_rows(
        holdout.fetchall()
    )
    assert all(0 <= risk <= 1 for risk in predictions.risk)
    if realistic:
        n_pos = predictions.rated_low.sum()
        n_neg = (~predictions.rated_low).sum()
        auc = (
            predictions.risk.rank()[predictions.rated_low].sum()
            - n_pos * (n_pos + 1) / 2
        ) / (n_pos * n_neg)
        assert auc > 0.78
        assert predictions.risk.mean() == pytest.approx(
            predictions.rated_low.mean(), abs=0.02
        )


def test_low_rating_model_ignores_holdout_ratings(feeds):
    tables = (feeds.lines, feeds.deliveries)
    cutoff = delivery.TRAINING_CUTOFF
    risks = (
        low_rating.low_rating_model(*tables, feeds.ratings, cutoff)
        .drop("rated_low")
        .collect()
    )
    is_holdout = col("order_id").isin([row.order_id for row in risks])
    perturbed_df = feeds.ratings.withColumn(
        "rating", when(is_holdout, 1).otherwise(col("rating"))
    )
    perturbed_risks = (
        low_rating.low_rating_model(*tables, perturbed_df, cutoff)
        .drop("rated_low")
        .collect()
    )
    assert dict(perturbed_risks) == pytest.approx(dict(risks), abs=1e-6)


def test_models_fall_back_to_defaults_without_training_data(feeds):
    early_cutoff = date(1990, 1, 1)
    durations_df = duration.delivery_duration_model(feeds.deliveries, early_cutoff)
    assert_same_rows(
        durations_df.select("predicted_minutes").distinct(),
        [(duration.DEFAULT_MINUTES,)],
    )
    risks_df = low_rating.low_rating_model(
        feeds.lines, feeds.deliveries, feeds.ratings, early_cutoff
    )
    assert sorted_rows(risks_df.select("risk").distinct()) == [(0.5,)]


def test_segmentation_converges_to_compact_clusters(spark, data_dir, realistic):
    customers = to_pandas(loyalty.customer_segments(spark, data_dir))
    expected_features = connect_duckdb(data_dir).sql(
        "SELECT customer_id, sum(price), count(DISTINCT order_date), "
        f"max(max(order_date)) OVER () - max(order_date) FROM {PURCHASES_SQL} "
        "WHERE order_date IS NOT NULL AND price >= 0 GROUP BY 1"
    )
    assert sorted_rows(customers.drop(columns="segment").values) == sorted_rows(
        expected_features.fetchall()
    )
    assert set(customers.segment) <= set(range(5))
    if realistic:
        features = np.log1p(
            customers[["total_spent", "visit_days", "days_since_last"]].to_numpy()
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[customers.segment == s].mean(axis=0) for s in range(5)]
        )
        assert ((features - centroids[customers.segment]) ** 2).sum() < 0.3 * (
            features**2
        ).sum()
        nearest_centroid = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_centroid == customers.segment).mean() > 0.98


@pytest.mark.parametrize("customers", [1, 2, 3])
def test_fewer_customers_than_segments(spark, tmp_path, customers):
    purchases = [(str(i), date(2021, 1, 1), 1) for i in range(customers)]
    data_dir = append_parquet_files(
        tmp_path, {"menu": [(1, "tea", 0)], "purchases": purchases}
    )
    segments_df = loyalty.customer_segments(spark, data_dir)
    assert sorted_rows(segments_df) == [(str(i), 0, 1, 0, 0) for i in range(customers)]


def products_by_customer(data_dir: str, date_condition: str) -> dict[str, set[int]]:
    purchases = connect_duckdb(data_dir).sql(
        f"SELECT customer_id, list(product_id) FROM {PURCHASES_SQL} WHERE order_date {date_condition} GROUP BY 1"
    )
    return {customer: set(products) for customer, products in purchases.fetchall()}


def validate_recommendations(recommendations_df, data_dir: str) -> dict[str, list[int]]:
    """Assert recommendations are valid and complete, and return each customer's in rank order."""
    menu = {
        product
        for (product,) in connect_duckdb(data_dir)
        .sql("SELECT product_id FROM menu")
        .fetchall()
    }
    history = products_by_customer(data_dir, "< '2021-05-01'")
    recommended = {customer: [] for customer in history}
    for customer, rank, product in sorted_rows(recommendations_df):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    for customer, purchased in history.items():
        assert set(recommended[customer]) <= menu - purchased
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]))
            == min(3, len(menu - purchased))
        )
    return recommended


def test_recommendations_beat_popularity_baseline(spark, data_dir, realistic):
    recommended = validate_recommendations(
        loyalty.product_recommendations(spark, data_dir), data_dir
    )
    if realistic:
        history = products_by_customer(data_dir, "< '2021-05-01'")
        holdout = products_by_customer(data_dir, ">= '2021-05-01'")
        popular = (
            pd.Series([p for purchased in history.values() for p in purchased])
            .value_counts()
            .index
        )
        baseline = {
            c: [p for p in popular if p not in purchased][:3]
            for c, purchased in history.items()
        }

        def count_hits(suggestions: dict) -> int:
            return sum(
                not holdout.get(c, set()).isdisjoint(s) for c, s in suggestions.items()
            )

        assert count_hits(recommended) > 1.2 * count_hits(baseline)


@pytest.mark.parametrize("few", [1, 4])
def test_recommendations_fall_back_to_best_sellers_with_few_neighbours(
    spark, odd_dir, few
):
    feeds = Feeds(spark, odd_dir)
    recommendations_df = recommendations.product_recommendations(
        feeds.purchases,
        feeds.menu,
        loyalty.HISTORY_CUTOFF,
        favourites=few,
        neighbours=few,
    )
    validate_recommendations(recommendations_df, odd_dir)


def test_recommendations_ignore_holdout_purchases(feeds):
    cutoff = loyalty.HISTORY_CUTOFF
    with_holdout, without_holdout = (
        sorted_rows(recommendations.product_recommendations(df, feeds.menu, cutoff))
        for df in (feeds.purchases, feeds.purchases.where(col("order_date") < cutoff))
    )
    assert with_holdout == without_holdout


def test_lapse_model_auc_and_calibration(spark, data_dir, realistic):
    predictions = to_pandas(loyalty.customer_lapse_model(spark, data_dir))
    expected = connect_duckdb(data_dir).sql(
        "SELECT customer_id, -max(day) FILTER (day < 0) AS since, "
        "NOT bool_or(day BETWEEN 0 AND 59) "
        "FROM (SELECT *, order_date - DATE '2021-05-01' AS day FROM purchases) "
        "WHERE customer_id IS NOT NULL GROUP BY 1 HAVING since > 0"
    )
    assert sorted_rows(predictions.drop(columns="risk").values) == sorted_rows(
        expected.fetchall()
    )
    assert predictions.risk.between(0, 1).all()
    if realistic:
        ranks = predictions.risk.rank()
        lapsed = predictions.lapsed
        assert (ranks[lapsed].mean() - (lapsed.sum() + 1) / 2) / (~lapsed).sum() > 0.87
        assert abs(predictions.risk.mean() - lapsed.mean()) < 0.05


def test_lapse_model_ignores_holdout_purchases(feeds):
    cutoff = loyalty.HISTORY_CUTOFF
    with_holdout_df, without_holdout_df = (
        lapse.customer_lapse_model(df, cutoff).select("customer_id", F.round("risk", 6))
        for df in (feeds.purchases, feeds.purchases.where(col("order_date") < cutoff))
    )
    assert sorted_rows(with_holdout_df) == sorted_rows(without_holdout_df)


def test_forecast_beats_mean_baseline(spark, data_dir, realistic):
    forecasts = sales.weekly_sales_forecast(spark, data_dir).collect()
    baseline = connect_duckdb(data_dir).sql(
        "SELECT region, platform, date_trunc('week', week_date)::DATE AS monday, sum(sales), "
        "avg(sum(sales)) FILTER (monday < '2020-10-05') OVER (PARTITION BY region, platform) "
        f"AS mean FROM ({duckdb_sql('clean_weekly_sales')}) "
        "WHERE region || platform || sales IS NOT NULL GROUP BY 1, 2, 3 "
        "QUALIFY monday >= '2020-10-05' AND mean IS NOT NULL"
    )
    baseline = baseline.fetchall()
    assert sorted_rows(row[:4] for row in forecasts) == sorted_rows(
        row[:4] for row in baseline
    )
    assert all(np.isfinite(row.forecast_sales) for row in forecasts)
    if realistic:
        error, baseline_error = (
            sum(abs(r[3] - r[4]) for r in rows) for rows in (forecasts, baseline)
        )
        assert error < 0.7 * baseline_error


def test_forecast_ignores_holdout_sales(feeds):
    cutoff = sales.FORECAST_START
    inflated_sales = col("sales") * when(col("week_date") >= cutoff, 9).otherwise(1)
    original_df, perturbed_df = (
        forecast.weekly_sales_forecast(df, cutoff).drop("actual_sales")
        for df in (feeds.sales, feeds.sales.withColumn("sales", inflated_sales))
    )
    assert_same_rows(original_df, perturbed_df.collect())


def test_forecast_recovers_steady_growth_despite_incomplete_week(spark, tmp_path):
    sales_by_week = {week: int(1e9 * 1.004**week) for week in range(-110, 4)} | {-52: 5}
    sales_by_date = {
        sales.FORECAST_START + timedelta(weeks=week): amount
        for week, amount in sales_by_week.items()
    }
    rows = [
        (f"{day:%d/%m/%y}", "N", "Kiosk", None, None, 1, amount)
        for day, amount in sales_by_date.items()
    ]
    forecasts = to_pandas(
        sales.weekly_sales_forecast(
            spark, append_parquet_files(tmp_path, {"weekly_sales": rows})
        )
    )
    assert len(forecasts) == 4
    assert list(forecasts.forecast_sales) == pytest.approx(
        list(forecasts.actual_sales), rel=1e-6
    )


def reference_adjusted_ratings(data_dir: str) -> list[tuple]:
    """Compute the expected adjusted ratings by solving the dense normal equations."""
    observed = connect_duckdb(data_dir).sql(
        "SELECT (SELECT min(customer_id) FROM customer_orders WHERE order_id = r.order_id) AS c, "
        f"(SELECT min(runner_id) FROM {DELIVERIES_SQL} WHERE order_id = r.order_id AND picked_up) "
        "AS n, rating FROM rating_feed AS r WHERE rating BETWEEN 1 AND 5 AND c + n IS NOT NULL"
    )
    customers, runners, ratings = np.array(observed.fetchall()).T
    runner_ids = np.unique(runners)
    design_matrix = (
        np.hstack(
            [runners[:, None] == runner_ids, customers[:, None] == np.unique(customers)]
        )
        * 1.0
    )
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        normal_matrix, design_matrix.T @ (ratings - ratings.mean())
    )
    return [
        (
            runner,
            (runners == runner).sum(),
            ratings[runners == runner].mean(),
            ratings.mean() + effect,
        )
        for runner, effect in zip(runner_ids, effects, strict=False)
    ]


@pytest.mark.parametrize("data_dir", ["sf0.01", "odd_dir"], indirect=True)
def test_runner_effects_match_least_squares_solution(spark, data_dir):
    adjusted = np.array(sorted_rows(delivery.adjusted_runner_ratings(spark, data_dir)))
    assert adjusted == pytest.approx(
        np.array(reference_adjusted_ratings(data_dir)), abs=1e-8
    )


def test_runner_effects_are_unchanged_by_salting(spark, monkeypatch):
    monkeypatch.setattr(runner_effects, "PAIRS_PER_PIECE", 3)
    data_dir = sample_dir("sf0.01")
    adjusted = np.array(sorted_rows(delivery.adjusted_runner_ratings(spark, data_dir)))
    assert adjusted == pytest.approx(
        np.array(reference_adjusted_ratings(data_dir)), abs=1e-8
    )


def test_runner_effects_handle_empty_or_constant_ratings(spark, empty_dir, feeds):
    assert sorted_rows(delivery.adjusted_runner_ratings(spark, empty_dir)) == []
    constant_df = feeds.ratings.withColumn("rating", lit(4))
    adjusted_df = runner_effects.adjusted_runner_ratings(
        feeds.lines, feeds.deliveries, constant_df
    )
    assert sorted_rows(
        adjusted_df.select("mean_rating", "adjusted_rating").distinct()
    ) == [(4.0, 4.0)]


def test_runner_effects_raise_when_not_converged(feeds):
    tables = feeds.lines, feeds.deliveries, feeds.ratings
    with pytest.raises(RuntimeError, match="did not settle"):
        runner_effects.adjusted_runner_ratings(*tables, max_steps=1)
