"""Test sketches and frequent itemsets against exact counts computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit, when

from tests.support import append_parquet_files, sorted_rows, connect_duckdb, sample_dir
from tillroll.crosscheck import duckdb_sql
from tillroll.operators import estimates
from tillroll.plans.delivery import queries


@pytest.fixture(params=["sf0.1", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    name = request.param
    return sample_dir(name) if name.startswith("sf") else request.getfixturevalue(name)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT order_id), count(DISTINCT customer_id) FROM customer_orders"
    exact = connect_duckdb(data_dir).sql(
        f"SELECT strftime(order_time, '%Y-%m'), {counts_sql} WHERE order_time IS NOT NULL GROUP BY 1 "
        f"UNION ALL SELECT 'all', {counts_sql}"
    )
    estimated = queries.approx_monthly_orders(spark, data_dir)
    for actual, expected in zip(
        sorted_rows(estimated), sorted_rows(exact.fetchall()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT hour(pickup_time), list_sort(list(duration_min)) "
        f"FROM ({duckdb_sql('clean_deliveries')}) "
        f"WHERE pickup_time IS NOT NULL AND duration_min IS NOT NULL GROUP BY 1"
    )
    durations = dict(exact.fetchall())
    estimated = sorted_rows(queries.approx_duration_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == sorted(
        (h, len(m)) for h, m in durations.items()
    )
    for hour, trip_count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(durations[hour], value)
            upper_rank = bisect_right(durations[hour], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * trip_count
                and upper_rank >= (probability - 0.005) * trip_count
            )


def test_reports_all_frequent_customisations_and_no_rare_ones(spark, data_dir):
    lines = connect_duckdb(data_dir).sql(
        "SELECT pizza_id, coalesce(nullif(exclusions, 'null'), ''), "
        "coalesce(nullif(extras, 'null'), '') FROM customer_orders"
    )
    counts = Counter(line for line in lines.fetchall() if line[1:] != ("", ""))
    total = counts.total()
    result = queries.approx_frequent_customisations(spark, data_dir)
    estimated_counts = {row[:3]: row[3] for row in sorted_rows(result)}
    assert {
        variant for variant, count in counts.items() if 200 * count >= total
    } <= set(estimated_counts)
    for variant, estimate in estimated_counts.items():
        assert 250 * counts[variant] >= total
        assert 1000 * abs(estimate - counts[variant]) <= total


@pytest.mark.parametrize("adaptive", [True, False])
def test_merged_sketches_find_heavy_hitters_in_long_tail_data(
    spark, set_conf, adaptive
):
    set_conf("spark.sql.adaptive.enabled", adaptive)
    set_conf("spark.sql.shuffle.partitions", 32)
    row_id = col("id")
    extras = when(row_id % 200 == 0, "1").when(row_id % 260 == 1, "2")
    lines = spark.range(400_000, numPartitions=12).select(
        lit(None).cast("long").alias("pizza_id"),
        lit("null").alias("exclusions"),
        extras.otherwise(concat(lit("x"), row_id)).alias("extras"),
    )
    actual = sorted_rows(estimates.approx_frequent_customisations(lines))
    assert actual == [(None, "", "1", pytest.approx(2000, abs=400))]


def test_frequent_extra_sets_are_exact(spark, data_dir):
    connection = connect_duckdb(data_dir)
    known_ids = {
        str(id_)
        for (id_,) in connection.sql("SELECT topping_id FROM pizza_toppings").fetchall()
    }
    extras = connection.sql(
        "SELECT string_split(extras, ', ') FROM customer_orders"
    ).fetchall()
    baskets = Counter(
        tuple(sorted(map(int, known_ids & set(extra_ids or ()))))
        for (extra_ids,) in extras
    )
    del baskets[()]
    total, expected = baskets.total(), []
    for size in range(1, len(known_ids) + 1):
        counts = Counter()
        for basket, line_count in baskets.items():
            counts.update(dict.fromkeys(combinations(basket, size), line_count))
        frequent = [
            (ids, line_count)
            for ids, line_count in counts.items()
            if 200 * line_count >= total
        ]
        if not frequent:
            break
        expected += [
            (", ".join(map(str, ids)), size, line_count) for ids, line_count in frequent
        ]
    assert sorted_rows(queries.frequent_extra_sets(spark, data_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(("others", "sets"), [(1393, 3), (1394, 1)])
def test_min_support_threshold_is_inclusive(spark, tmp_path, others, sets):
    extras = ["10, 2, 10"] * 7 + ["2"] * others + ["99", None] * 50
    tables = {
        "pizza_toppings": [(2, "Fig"), (10, None)],
        "customer_orders": [(1, 1, 1, None, extra_ids, None) for extra_ids in extras],
    }
    expected = [("2", 1, others + 7), ("10", 1, 7), ("2, 10", 2, 7)][:sets]
    assert sorted_rows(
        queries.frequent_extra_sets(spark, append_parquet_files(tmp_path, tables))
    ) == sorted_rows(expected)
