"""Query plan properties required to scale to tables much larger than the test data."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.plans import get_physical_plan
from tests.support import sorted_rows, sample_dir
from tillroll.catalog import PLANS, QUERIES
from tillroll.crosscheck import sql_files
from tillroll.operators import lookups

EXACT_QUERIES = [name for name in QUERIES if name in sql_files()]
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_plans_use_equi_joins_and_jit_compilable_code(spark, name):
    result = QUERIES[name](spark, sample_dir("sf0.001"))
    result.collect()
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow", get_physical_plan(result)
    )
    with redirect_stdout(StringIO()) as codegen_output:
        result.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", codegen_output.getvalue())
    assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "name",
    ["sequence_sort", "sales_subtotals", "region_reporting_gaps", "missing_weeks"],
)
def test_reused_table_is_scanned_once(spark, name):
    result = QUERIES[name](spark, sample_dir("sf0.001"))
    result.collect()
    assert get_physical_plan(result).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("line_labels", 0),
        ("line_ingredient_lists", 0),
        ("delivery_speed", 0),
        ("sequence_delete_at", 0),
        ("sequence_insert_at", 0),
        ("order_labels", 1),
        ("order_ingredient_lists", 1),
        ("customer_spend", 1),
    ],
)
def test_small_tables_add_no_shuffles(spark, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir("sf0.1")))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "transactions_by_platform",
            "ReadSchema: struct<platform:string,transactions:bigint>",
        ),
        (
            "runner_success_rate",
            "ReadSchema: struct<runner_id:bigint,cancellation:string>",
        ),
        (
            "delivered_by_product",
            "ReadSchema: struct<order_id:bigint,cancellation:string>",
        ),
        ("base_revenue", "ReadSchema: struct<order_id:bigint,pizza_id:bigint>"),
        ("visit_days", "ReadSchema: struct<customer_id:string,order_date:date>"),
        ("top_segments", "EqualTo(platform,Retail)"),
        ("promo_points", "LessThanOrEqual(order_date,2021-01-31)"),
        ("sequence_sort", "ReadSchema: struct<seq_id:bigint,value:bigint>"),
    ],
)
def test_column_pruning_and_predicate_pushdown(spark, name, expected):
    assert expected in get_physical_plan(QUERIES[name](spark, sample_dir("sf0.001")))


def test_frequent_itemsets_do_not_depend_on_lookup_inlining(
    spark, odd_dir, monkeypatch
):
    inlined_rows = sorted_rows(PLANS["frequent_extra_sets"](spark, odd_dir))
    monkeypatch.setattr(lookups, "INLINE_ENTRIES", 0)
    assert sorted_rows(PLANS["frequent_extra_sets"](spark, odd_dir)) == inlined_rows
