"""Test batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import make_edge_case_tables
from tests.support import (
    Stopped,
    append_parquet_files,
    assert_matches_sql,
    sorted_rows,
    fail_before_commit,
)
from tillroll.catalog import JOBS
from tillroll.crosscheck import sql_files
from tillroll.plans.delivery import jobs, rating_tables
from tillroll.sources.inputs import SchemaError
from tillroll.sources.tables import Table

MONDAY = datetime(2021, 3, 1, 12)
TUESDAY = datetime(2021, 3, 2, 12)


def read_table_rows(spark, path: Path) -> list[tuple]:
    return sorted_rows(Table(spark, str(path)).read())


@pytest.mark.parametrize(
    ("name", "tables", "stop_at"),
    [
        ("loyalty_reports_job", 10, "promo_points"),
        ("weekly_sales_reports_job", 1 + 9, "missing_weeks"),
        ("delivery_reports_job", 27, "order_labels"),
    ],
)
def test_rerun_after_failure_writes_correct_reports(
    spark, odd_dir, tmp_path, name, tables, stop_at
):
    with fail_before_commit(stop_at), pytest.raises(Stopped):
        JOBS[name](spark, odd_dir, str(tmp_path))
    assert_matches_sql(JOBS[name](spark, odd_dir, str(tmp_path)), name, odd_dir)

    report_dirs = [path for path in tmp_path.iterdir() if path.name in sql_files()]
    assert len(report_dirs) == tables
    for path in report_dirs:
        assert_matches_sql(Table(spark, str(path)).read(), path.name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "clean_order_lines",
        "clean_deliveries",
        "clean_weekly_sales",
        "delivery_report",
        "delivery_feed_audit",
        "latest_ratings_upsert",
        "append_ratings",
        "delivery_settlement_job",
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    JOBS[name](spark, odd_dir, str(tmp_path))
    assert_matches_sql(JOBS[name](spark, odd_dir, str(tmp_path)), name, odd_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("loyalty_reports_job", "loyalty_members"),
        ("weekly_sales_reports_job", "weekly_sales"),
        ("delivery_reports_job", "pizza_toppings"),
    ],
)
def test_schema_error_in_last_file_fails_job_before_any_write(
    spark, tmp_path, name, table
):
    data_dir = append_parquet_files(tmp_path / "in", make_edge_case_tables())
    pq.write_table(
        pa.table({"unrelated": [1]}), f"{data_dir}/{table}.parquet/z-last.parquet"
    )
    with pytest.raises(SchemaError, match=table):
        JOBS[name](spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_invalid_daily_ratings_batch_is_fully_rejected_and_reported(spark, tmp_path):
    accepted_rows = [
        (1, 5, "fine", MONDAY),
        (1, 5, "fine", MONDAY),
        (None, None, None, MONDAY),
    ]
    rejected_rows = [(2, 4, None, TUESDAY), (3, 6, None, TUESDAY), (4, 0, None, None)]
    data_dir = append_parquet_files(
        tmp_path / "in", {"rating_feed": accepted_rows + rejected_rows}
    )
    output_dir = tmp_path / "out"

    for _ in range(2):
        assert sorted_rows(
            jobs.append_ratings(spark, data_dir, str(output_dir), load_id="march")
        ) == sorted_rows(accepted_rows)
    assert read_table_rows(spark, output_dir / "rejected_batches") == [
        (date(2021, 3, 2), 2, 1),
        (None, 1, 1),
    ]
    assert sorted_rows(
        jobs.append_ratings(spark, data_dir, str(output_dir), load_id="april")
    ) == sorted_rows(accepted_rows * 2)


@pytest.mark.parametrize("rating", [0, 6])
def test_rejected_batch_leaves_table_unchanged(spark, raw, tmp_path, rating):
    table = rating_tables.get_or_create_ratings_table(spark, str(tmp_path))
    accepted_rows = [(1, 1, None, MONDAY), (2, None, None, MONDAY)]
    rating_tables.append_batch(table, raw("rating_feed", accepted_rows))
    invalid_df = raw("rating_feed", [(3, 5, None, TUESDAY), (4, rating, None, TUESDAY)])
    with pytest.raises(rating_tables.RatingRangeError):
        rating_tables.append_batch(table, invalid_df)
    assert sorted_rows(table.read()) == accepted_rows


@pytest.mark.parametrize("seed", [1, 2])
def test_ratings_upsert_is_independent_of_batching(spark, raw, odd_dir, tmp_path, seed):
    ratings = list(make_edge_case_tables()["rating_feed"])
    Random(seed).shuffle(ratings)
    table = rating_tables.get_or_create_ratings_table(spark, str(tmp_path))
    for batch in (ratings[:30], ratings[30:70], [], ratings[70:], ratings[:30]):
        rating_tables.merge_batch(table, raw("rating_feed", batch))
    assert_matches_sql(table.read(), "latest_ratings_upsert", odd_dir)
    assert spark.read.parquet(f"{tmp_path}/_data/version=5").isEmpty()


def test_audit_quarantines_original_rows_with_failed_rules(spark, tmp_path):
    # The data quality violations in these rows are synthetic.
    invalid_line = (2, 7, 99, "01", "null", MONDAY)
    early_pickup = (1, 1, "2021-03-01 11:00:00", "2km", "5", None)
    on_time_pickup = (1, 1, "2021-03-01 12:00:00", "2km", "5", None)
    unmatched_delivery = (3, None, "soon", "null", None, " ")
    tables = {
        "pizza_names": [(1, None)],
        "pizza_toppings": [(1, None)],
        "runners": [(1, None)],
        "customer_orders": [(1, 7, 1, "1", "", MONDAY), invalid_line],
        "runner_orders": [early_pickup, on_time_pickup, unmatched_delivery],
        "rating_feed": [(1, None, None, None), (1, 9, "?", MONDAY)],
    }
    output_dir = tmp_path / "out"
    jobs.delivery_feed_audit(
        spark, append_parquet_files(tmp_path / "in", tables), str(output_dir)
    )

    assert read_table_rows(spark, output_dir / "bad_customer_orders") == [
        (*invalid_line, ["unknown_pizza", "unknown_topping", "not_dispatched"])
    ]
    assert read_table_rows(spark, output_dir / "bad_runner_orders") == [
        (*early_pickup, ["repeated_order", "pickup_before_order"]),
        (*on_time_pickup, ["repeated_order"]),
        (*unmatched_delivery, ["no_lines", "unknown_runner", "unreadable_pickup"]),
    ]
    invalid_ratings = read_table_rows(spark, output_dir / "bad_rating_feed")
    assert invalid_ratings == [(1, 9, "?", MONDAY, ["rating_out_of_range"])]


def test_settlement_bills_once_pays_every_trip_and_quarantines_unpriced_lines(
    spark, tmp_path
):
    trip = (1, 7, "soon", "2km", None, "cancelled")
    unpriced_line = (1, 5, 3, "null", "1", MONDAY)
    tables = {
        "pizza_names": [(1, "Orchard Blue"), (3, "Special")],
        "customer_orders": [
            (1, 5, 1, None, "1, x", None),
            unpriced_line,
            (2, 5, 3, None, None, None),
        ],
        "runner_orders": [
            *(trip, trip),
            (1, None, "later", "1.5", None, None),
            (9, 7, "", None, None, None),
        ],
    }
    data_dir = append_parquet_files(tmp_path / "in", tables)
    output_dir = tmp_path / "out"
    with fail_before_commit("runner_settlements"), pytest.raises(Stopped):
        jobs.delivery_settlement_job(spark, data_dir, str(output_dir))

    settlements_df = jobs.delivery_settlement_job(spark, data_dir, str(output_dir))
    assert sorted_rows(settlements_df) == [
        (1, 2, 1, 15.5, Decimal("1.05"), Decimal("14.45")),
        (9, 0, 0, 0, 0, 0),
    ]
    expected_payouts = [(7, 2, 2, Decimal("0.6")), (None, 1, 1.5, Decimal("0.45"))]
    assert read_table_rows(spark, output_dir / "runner_settlements") == expected_payouts
    assert read_table_rows(spark, output_dir / "unpriced_lines") == [unpriced_line]
