"""No task receives an entire hot key, or all duplicates of a row, making up a third of a table."""

from collections.abc import Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id, shiftright, xxhash64

from tests.plans import find_skewed_shuffles
from tests.support import assert_matches_sql, sample_dir
from tillroll.catalog import PLANS, QUERIES
from tillroll.crosscheck import sql_files
from tillroll.operators import pickups, relational, sequences
from tillroll.sources.inputs import read_input
from tillroll.sources.schemas import SCHEMAS

EXACT_QUERIES = [name for name in QUERIES if name in sql_files()]
# A runner's shifts are processed in one task, whose input size is bounded by the time range.
# The other plans are not covered here yet.
NON_IDEMPOTENT_PLANS = [
    "stream_runner_shifts",
    "adjusted_runner_ratings",
    "append_ratings",
    "delivery_reports_job",
    "weekly_sales_reports_job",
]
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.files.minPartitionNum": 8,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def write_skewed_tables(spark, data_dir: Path, hot_values: dict[str, dict]) -> str:
    """Write the sample tables, applying `hot_values` to a third of each listed table's rows."""
    for name in SCHEMAS:
        df = read_input(spark, sample_dir("sf0.01"), name)
        if name in hot_values:
            hot_df, remaining_df = df.randomSplit([1.0, 2.0], seed=1)
            overrides = {
                column: lit(value).cast(df.schema[column].dataType)
                for column, value in hot_values[name].items()
            }
            df = hot_df.withColumns(overrides).unionByName(remaining_df).repartition(8)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def sample_row(spark, name: str, condition: str = "true") -> dict:
    return (
        read_input(spark, sample_dir("sf0.01"), name)
        .filter(condition)
        .dropna()
        .first()
        .asDict()
    )


@pytest.fixture(scope="module")
def trip(spark) -> dict:
    is_delivered = (
        "pickup_time LIKE '2021-06%' AND cancellation = '' AND distance LIKE '_._km'"
    )
    return sample_row(spark, "runner_orders", is_delivered)


@pytest.fixture(scope="module")
def hot_dir(spark, trip, tmp_path_factory) -> str:
    """Write tables skewed on one visit, order, runner and sequence; other columns still vary."""
    purchase = sample_row(spark, "purchases")
    row_id = monotonically_increasing_id()
    hot_values = {
        "purchases": {
            "customer_id": purchase["customer_id"],
            "order_date": purchase["order_date"],
        },
        "customer_orders": {"order_id": trip["order_id"]},
        "runner_orders": {"runner_id": trip["runner_id"]},
        "rating_feed": {"order_id": trip["order_id"]},
        "seq_values": {
            "seq_id": -1,
            "pos": row_id,
            "value": shiftright(xxhash64(row_id), 20),
        },
    }
    return write_skewed_tables(spark, tmp_path_factory.mktemp("hot"), hot_values)


@pytest.fixture(scope="module")
def copies_dir(spark, trip, tmp_path_factory) -> str:
    """Write many duplicates of one purchase, order line, dispatch, sales row and sequence value."""
    hot_values = {
        "purchases": sample_row(spark, "purchases"),
        "customer_orders": sample_row(
            spark, "customer_orders", f"order_id != {trip['order_id']}"
        ),
        "runner_orders": trip,
        "weekly_sales": sample_row(spark, "weekly_sales"),
        "seq_values": {"seq_id": -1, "pos": monotonically_increasing_id(), "value": 5},
    }
    return write_skewed_tables(spark, tmp_path_factory.mktemp("copies"), hot_values)


@pytest.fixture(scope="module", autouse=True)
def as_if_huge(spark, hot_dir, copies_dir) -> Iterator[None]:
    """Lower the Spark and library size thresholds so that the sample tables exceed them."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for key, value in SCALED_DOWN_CONF.items():
        spark.conf.set(key, value)
    with patch.object(sequences, "BLOCK_BITS", 8), patch.object(
        relational, "PIECE_ROWS", 100
    ):
        yield
    for key in SCALED_DOWN_CONF:
        spark.conf.unset(key)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("tables", ["hot", "copies"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_has_no_skewed_shuffles(
    request, outcomes, spark, hot_dir, copies_dir, tables, name
):
    data_dirs = {"hot": hot_dir, "copies": copies_dir}

    def check_query(tables: str, name: str) -> None:
        result = QUERIES[name](spark, data_dirs[tables])
        assert_matches_sql(result, name, data_dirs[tables])
        assert find_skewed_shuffles(result) == []

    outcomes(request.node, check_query)


def test_naive_join_to_aggregate_is_skewed(spark, hot_dir):
    lines_df = read_input(spark, hot_dir, "customer_orders")
    joined_df = lines_df.join(lines_df.groupBy("order_id").count(), "order_id")
    joined_df.collect()
    assert find_skewed_shuffles(joined_df) != []


def test_partial_shift_count_for_hot_runner_is_bounded_by_time_range(spark):
    days, minutes_per_day = 5, 24 * 60
    pickups_df = spark.range(days * minutes_per_day).selectExpr(
        "1L AS runner_id",
        "timestamp_ntz '2021-06-01' + make_dt_interval(0, 0, int(id)) AS pickup_time",
        "1.0 AS distance_km",
    )
    partial_shifts_df = pickups.build_partial_shifts(pickups_df)
    assert (
        partial_shifts_df.count() == days * minutes_per_day / pickups.MAX_BREAK_MINUTES
    )


@pytest.mark.parametrize(
    "name", sorted({*PLANS} - {*EXACT_QUERIES, *NON_IDEMPOTENT_PLANS})
)
def test_plan_steps_have_no_skewed_shuffles(spark, hot_dir, written, name):
    result = PLANS[name](spark, hot_dir)
    if name in sql_files():
        assert_matches_sql(result, name, hot_dir)
    for df in [*written, result]:
        df.collect()
        assert find_skewed_shuffles(df) == []
