"""Test job and stream shuffles and scans using the physical plans of the tables they write."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.odd_rows import make_edge_case_tables
from tests.plans import get_physical_plan, get_shuffle_row_counts
from tests.support import append_parquet_files, assert_matches_sql, sample_dir
from tillroll.catalog import PLANS
from tillroll.crosscheck import sql_files
from tillroll.models import runner_effects
from tillroll.operators import cleansing, labels
from tillroll.plans.delivery import rating_tables
from tillroll.plans.feeds import Feeds
from tillroll.sources import workspace
from tillroll.sources.tables import Table

HISTORY, PENDING = 6000, 1000
NOON = datetime(2021, 1, 1, 12)


def max_shuffle_rows(dfs: list[DataFrame]) -> int:
    for df in dfs:
        df.collect()
    plans = (df._jdf.queryExecution().executedPlan() for df in dfs)
    return max(
        sum(row_counts) for plan in plans for row_counts in get_shuffle_row_counts(plan)
    )


def make_feeds(keys: range) -> dict[str, list[tuple]]:
    """Build one row per key for each feed. All shifts belong to one runner, on distinct days."""
    return {
        "purchases": [(f"card {n * 7919 % 10007}", date(2021, 1, 1), 1) for n in keys],
        "customer_orders": [(n, 1, 1, None, None, NOON) for n in keys],
        "runner_orders": [
            (n, 1, f"{NOON + timedelta(n)}", "1km", None, None) for n in keys
        ],
        "rating_feed": [(n, 5, None, NOON + timedelta(keys.step)) for n in keys],
    }


def test_delivery_job_reuses_order_joins(spark, written, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10k")
    PLANS["delivery_reports_job"](spark, sample_dir("sf0.01"))
    plans = "\n".join(map(get_physical_plan, written))
    shuffles = re.findall(r"\bExchange hashpartitioning.*order_id", plans)
    assert len(shuffles) <= 21


def test_delivery_reports_shuffle_only_ratings_by_order_id(
    spark, tmp_path, written, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10k")
    data_dir = append_parquet_files(
        tmp_path, make_edge_case_tables() | make_feeds(range(HISTORY))
    )
    result = PLANS["delivery_reports_job"](spark, data_dir)
    assert_matches_sql(result, "delivery_reports_job", data_dir)
    plans = "\n".join(map(get_physical_plan, written))
    shuffle_inputs = re.findall(r"\bExchange hashpartitioning.*order_id.*\n(.*)", plans)
    assert [node for node in shuffle_inputs if "rating#" not in node] == []
    assert spark.sql("SHOW TABLES LIKE 'tillroll_*'").isEmpty()


def test_oversized_order_disables_bucketing(spark, tmp_path, written, monkeypatch):
    monkeypatch.setattr(workspace, "BUCKET_ROWS", 400)
    data_dir = append_parquet_files(tmp_path / "in", make_edge_case_tables())
    append_parquet_files(
        data_dir, {"customer_orders": [(1, 1, 1, None, None, NOON)] * 801}
    )
    PLANS["delivery_reports_job"](spark, data_dir, str(tmp_path / "out"))
    assert "Bucketed: true" not in "".join(map(get_physical_plan, written))
    report_dirs = [
        path for path in (tmp_path / "out").iterdir() if path.name in sql_files()
    ]
    assert len(report_dirs) == 27
    for path in report_dirs:
        assert_matches_sql(Table(spark, str(path)).read(), path.name, data_dir)


def test_bucket_count_scales_with_rows_and_is_none_for_hot_or_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "BUCKET_ROWS", 100)
    cores = spark.sparkContext.defaultParallelism
    keys_df = spark.range(100 * cores)
    assert workspace.choose_bucket_count("id", keys_df.limit(0)) == cores
    assert (
        workspace.choose_bucket_count("id", keys_df, spark.range(200 * cores))
        == 3 * cores
    )
    assert (
        workspace.choose_bucket_count(
            "id", keys_df, spark.range(201).selectExpr("7L AS id")
        )
        is None
    )
    assert (
        workspace.choose_bucket_count("id", keys_df.selectExpr("nullif(id, 7) AS id"))
        is None
    )


def test_loyalty_job_scans_purchases_once(spark, written, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    PLANS["loyalty_reports_job"](spark, sample_dir("sf0.001"))
    assert "".join(map(get_physical_plan, written)).count("purchases.parquet") == 1


def test_long_recipe_adds_no_aggregates_to_ingredient_lists(spark, raw):
    feeds = Feeds(spark, sample_dir("sf0.001"))
    names_df = feeds.names.union(raw("pizza_names", [(-1, "Everything")]))
    long_recipe_df = raw("pizza_recipes", [(-1, ", ".join(["1", "2"] * 50))])

    def count_aggregates(recipes_df: DataFrame) -> int:
        result = labels.order_ingredient_lists(
            feeds.lines, names_df, recipes_df, feeds.toppings
        )
        return get_physical_plan(result).count("partial_")

    assert (
        count_aggregates(feeds.recipes)
        == count_aggregates(feeds.recipes.union(long_recipe_df))
        == 1
    )


def test_ingredient_lists_sort_order_lines_without_recipe_columns(raw, set_conf):
    set_conf("spark.sql.adaptive.enabled", False)
    order_lines = [(1, 1, 1, "1", "2", NOON), (1, 1, 1, None, None, NOON)]
    result = labels.order_ingredient_lists(
        cleansing.clean_order_lines(raw("customer_orders", order_lines)),
        raw("pizza_names", [(1, "Garden")]),
        raw("pizza_recipes", [(1, "1, 2")]),
        raw("pizza_toppings", [(1, "Egg"), (2, "Fig")]),
    )
    assert result.collect() == [(1, "Garden: Egg, 2xFig, Fig")]
    plan = result._jdf.queryExecution().sparkPlan()
    nodes = plan.toString().splitlines()
    (aggregate_index,) = (
        i for i, node in enumerate(nodes) if "partial_collect_list" in node
    )
    input_schema = plan.p(aggregate_index).child().schema().catalogString()
    assert input_schema == "struct<order_id:bigint,pizza_name:string,places:array<int>>"


def test_runner_effects_iteration_does_not_shuffle_pairs(spark, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(runner_effects, "PAIRS_PER_PIECE", 50)
    skewed_runner_id = "if(id % 3 = 0, 0, id % 200) AS runner_id"
    pairs_df = spark.range(HISTORY).selectExpr(skewed_runner_id, "id AS customer_id")
    with runner_effects._cache_partitioned_pairs(
        runner_effects._with_salt_counts(pairs_df), "runner"
    ) as cached_df:
        runners_df = spark.createDataFrame(
            cached_df["runner_id", "runner_pieces"].distinct().toArrow()
        )
        joined_df = runner_effects._salted_join(cached_df, runners_df, "runner")
        assert len(joined_df.collect()) == HISTORY
        assert max_shuffle_rows([joined_df]) < 300
        assert max(map(len, cached_df.rdd.glom().collect())) < HISTORY / 4


def test_small_merge_does_not_shuffle_stored_ratings(
    spark, raw, tmp_path, written, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "3k")
    table = rating_tables.get_or_create_ratings_table(spark, str(tmp_path / "ratings"))
    for num_rows in (HISTORY, PENDING, 5):
        written.clear()
        batch_dir = append_parquet_files(
            tmp_path / str(num_rows), make_feeds(range(0, HISTORY, HISTORY // num_rows))
        )
        rating_tables.merge_batch(table, Feeds(spark, batch_dir).ratings)
    assert max_shuffle_rows(written) <= PENDING
    assert "GreaterThanOrEqual(order_id,0)" in get_physical_plan(written[-1])


@pytest.mark.parametrize(
    "name",
    [
        "stream_loyalty_points",
        "stream_runner_shifts",
        "stream_order_status",
        "stream_order_pickup_match",
    ],
)
def test_small_late_batch_does_not_shuffle_history(
    spark, tmp_path, written, set_conf, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "3k")
    append_parquet_files(tmp_path, {"menu": [(1, "soup", 5)], "loyalty_members": []})
    for num_rows in (HISTORY, PENDING, 5):
        written.clear()
        data_dir = append_parquet_files(
            tmp_path, make_feeds(range(0, HISTORY, HISTORY // num_rows))
        )
        result = PLANS[name](spark, data_dir, str(tmp_path / "out"))
    assert max_shuffle_rows(written) <= PENDING
    assert_matches_sql(result, name, data_dir)
