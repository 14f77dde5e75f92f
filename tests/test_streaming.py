"""Test that streams match batch results however input files are split, delayed or replayed."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.odd_rows import make_edge_case_tables
from tests.support import (
    Stopped,
    append_parquet_files,
    make_arrow_table,
    assert_matches_sql,
    sorted_rows,
    fail_before_commit,
)
from tillroll.catalog import STREAMS
from tillroll.sources.tables import Table
from tillroll.streaming import loads, pickups, totals
from tillroll.streaming.batches import FeedStream

FEEDS = ("purchases", "customer_orders", "runner_orders", "rating_feed", "weekly_sales")
NUM_FEED_PARTS = 5
# The table that each stream writes last in a micro-batch.
LAST_TABLE_BY_STREAM = {
    "stream_hourly_order_volume": "hourly_order_volume",
    "stream_loyalty_points": "points_balances",
    "stream_ratings_ingest": "quarantine",
    "stream_latest_ratings": "latest_ratings",
    "stream_weekly_sales_load": "monthly_platform_totals",
    "stream_order_pickup_match": "pickup_matches",
    "stream_runner_shifts": "runner_shifts",
    "stream_order_status": "order_status",
}


def append_feed_parts(data_dir: Path, *parts: int) -> str:
    """Append the given parts of the edge-case feeds. Rows are unordered, so many arrive late."""
    tables = make_edge_case_tables()
    if 0 in parts:
        append_parquet_files(
            data_dir, {name: tables[name] for name in ("menu", "loyalty_members")}
        )
    for part in parts:
        append_parquet_files(
            data_dir, {name: tables[name][part::NUM_FEED_PARTS] for name in FEEDS}
        )
    return str(data_dir)


def fail_before_checkpoint():
    """Make micro-batches fail after writing all their tables but before the checkpoint commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, process_batch
    ) -> DataStreamWriter:
        def process_and_fail(batch_df, batch_id) -> None:
            process_batch(batch_df, batch_id)
            raise Stopped

        return original_foreach_batch(writer, process_and_fail)

    return patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def make_pickup_row(pickup_time: str, order_id: int = 1) -> tuple:
    return (order_id, 9, f"2021-{pickup_time}:00", "1km", None, None)


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_despite_failures_and_late_files(spark, tmp_path, name):
    def run_stream(*parts: int):
        data_dir = append_feed_parts(tmp_path / "in", *parts)
        return STREAMS[name](spark, data_dir, str(tmp_path / "out"), files_per_batch=1)

    assert_matches_sql(run_stream(0), name, str(tmp_path / "in"))
    for failure, part in (
        (fail_before_commit(LAST_TABLE_BY_STREAM[name]), 1),
        (fail_before_checkpoint(), 2),
    ):
        with failure, pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream(part)
    assert_matches_sql(run_stream(3, 4), name, str(tmp_path / "in"))
    assert_matches_sql(run_stream(), name, str(tmp_path / "in"))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source(spark, tmp_path, name):
    for feed in FEEDS:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert sorted_rows(STREAMS[name](spark, str(tmp_path))) == []


@pytest.mark.parametrize("name", STREAMS)
def test_partitioned_feed_resumes_with_new_partition(spark, odd_dir, tmp_path, name):
    tables = make_edge_case_tables()
    data_dir = append_parquet_files(
        tmp_path, {name: tables[name] for name in ("menu", "loyalty_members")}
    )
    for part in range(2):
        for feed in FEEDS:
            partition_dir = tmp_path / f"{feed}.parquet" / f"arrived={part}"
            partition_dir.mkdir(parents=True)
            pq.write_table(
                make_arrow_table(feed, tables[feed][part::2]),
                partition_dir / "rows.parquet",
            )
        result = STREAMS[name](spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(result, name, odd_dir)


def test_feed_can_be_partitioned_by_schema_column(spark, raw, tmp_path):
    ratings_df = raw("rating_feed", [(1, 5, "fine", None), (2, 9, None, None)])
    ratings_df.write.partitionBy("rating").parquet(
        str(tmp_path / "rating_feed.parquet")
    )
    assert sorted_rows(
        loads.stream_ratings_ingest(spark, str(tmp_path)).drop("destination")
    ) == sorted_rows(ratings_df)


def test_schema_mismatch_in_new_file_fails_stream(spark, tmp_path):
    stream = FeedStream(spark, append_feed_parts(tmp_path, 0))
    processed_batches = []
    feed_df = stream.feed("rating_feed")
    Table(spark, str(tmp_path / "ratings")).create(feed_df.schema)
    without_rating = make_arrow_table("rating_feed", [(1, 5, None, None)]).drop_columns(
        "rating"
    )
    pq.write_table(without_rating, tmp_path / "rating_feed.parquet" / "z-last.parquet")
    with pytest.raises(
        StreamingQueryException, match="rating should be int but is missing"
    ):
        stream.run(
            feed_df,
            lambda *args: processed_batches.append(args),
            str(tmp_path),
            "ratings",
            None,
        )
    assert processed_batches == []


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    def ingest_rating(order_id: int, modified_at: datetime) -> list[tuple]:
        existing_files = set(tmp_path.glob("rating_feed.parquet/*"))
        data_dir = append_parquet_files(
            tmp_path, {"rating_feed": [(order_id, 5, None, None)]}
        )
        (new_file,) = set(tmp_path.glob("rating_feed.parquet/*")) - existing_files
        os.utime(new_file, (modified_at.timestamp(), modified_at.timestamp()))
        ratings_df = loads.stream_ratings_ingest(spark, data_dir, str(tmp_path / "out"))
        return sorted_rows(ratings_df.select("order_id"))

    assert ingest_rating(1, modified_at=datetime(2021, 6, 1)) == [(1,)]
    assert ingest_rating(2, modified_at=datetime(2021, 1, 1)) == [(1,), (2,)]


def test_stream_rejects_existing_table_without_checkpoint(spark, raw, tmp_path):
    Table(spark, str(tmp_path / "ratings")).replace(
        raw("rating_feed", [(1, 5, None, None)])
    )
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        loads.stream_ratings_ingest(
            spark, append_feed_parts(tmp_path / "in", 0), str(tmp_path)
        )


def test_stream_with_trigger_interval_ingests_files_until_stopped(spark, tmp_path):
    def append_order_line() -> str:
        order_line = (1, 1, 1, None, None, datetime(2021, 5, 1))
        return append_parquet_files(tmp_path / "in", {"customer_orders": [order_line]})

    def wait_for_pizza_count(expected_count: int) -> None:
        volume_table = Table(spark, str(tmp_path / "hourly_order_volume"))
        for _ in range(600):
            with suppress(FileNotFoundError):
                if sorted_rows(volume_table.read().select("pizzas_ordered")) == [
                    (expected_count,)
                ]:
                    return
            time.sleep(0.1)
        pytest.fail(f"The table never showed {expected_count} pizzas")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.stream_hourly_order_volume,
            spark,
            append_order_line(),
            str(tmp_path),
            "1 second",
        )
        try:
            wait_for_pizza_count(1)
            append_order_line()
            wait_for_pizza_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted_rows(future.result()) == [(datetime(2021, 5, 1), 2, 0)]


def test_weekly_load_writes_all_cleansed_rows(spark, tmp_path):
    data_dir = append_feed_parts(tmp_path / "in", 0, 1, 2)
    loads.stream_weekly_sales_load(spark, data_dir, str(tmp_path), files_per_batch=2)
    cleansed_df = Table(spark, str(tmp_path / "clean_weekly_sales")).read()
    assert_matches_sql(cleansed_df, "clean_weekly_sales", data_dir)


def test_late_pickups_extend_and_merge_existing_shifts(spark, tmp_path):
    def ingest_pickups(*times: str) -> list[tuple]:
        data_dir = append_parquet_files(
            tmp_path, {"runner_orders": [make_pickup_row(f"03-14 {t}") for t in times]}
        )
        shifts_df = pickups.stream_runner_shifts(spark, data_dir, str(tmp_path / "out"))
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", n)
            for _, start, end, n, _ in sorted_rows(shifts_df)
        ]

    evening_shift = ("20:00", "20:00", 1)
    assert ingest_pickups("03:30", "07:30", "20:00") == [
        ("03:30", "03:30", 1),
        ("07:30", "07:30", 1),
        evening_shift,
    ]
    assert ingest_pickups("01:30", "07:30") == [
        ("01:30", "03:30", 2),
        ("07:30", "07:30", 2),
        evening_shift,
    ]
    assert ingest_pickups("05:30", "09:31") == [
        ("01:30", "07:30", 5),
        ("09:31", "09:31", 1),
        evening_shift,
    ]


def test_matches_pickups_across_midnight_in_either_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pickups, "_PERIOD_DAYS", 1)

    def ingest_and_get_waits(
        ordered_ids: list[int], picked_up_ids: list[int]
    ) -> list[tuple]:
        tables = {
            "customer_orders": [
                (n, 1, 1, None, None, datetime(2021, 3, 31, 23)) for n in ordered_ids
            ],
            "runner_orders": [make_pickup_row("04-01 01:00", n) for n in picked_up_ids],
        }
        data_dir = append_parquet_files(tmp_path, tables)
        matches_df = pickups.stream_order_pickup_match(
            spark, data_dir, str(tmp_path / "out")
        )
        return sorted_rows(matches_df.select("order_id", "wait_minutes"))

    assert ingest_and_get_waits(ordered_ids=[1], picked_up_ids=[2]) == []
    assert ingest_and_get_waits(ordered_ids=[2], picked_up_ids=[]) == [(2, 120.0)]
    assert ingest_and_get_waits(ordered_ids=[], picked_up_ids=[1, 1]) == [
        (1, 120.0),
        (1, 120.0),
        (2, 120.0),
    ]


def test_new_member_bonus_applies_from_next_batch(spark, tmp_path):
    day = date(2021, 5, 1)

    def ingest_and_get_balances(**tables: list) -> list[tuple]:
        data_dir = append_parquet_files(
            tmp_path, {"purchases": [("A", day, 1)], **tables}
        )
        return sorted_rows(
            totals.stream_loyalty_points(spark, data_dir, str(tmp_path / "out"))
        )

    assert ingest_and_get_balances(menu=[(1, "soup", 5)], loyalty_members=[]) == [
        ("A", 1, 50, day)
    ]
    assert ingest_and_get_balances(loyalty_members=[("A", day)]) == [("A", 2, 150, day)]
