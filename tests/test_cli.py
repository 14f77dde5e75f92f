"""Tests for the command-line interface."""

import re
from datetime import date

import pytest

from tests.support import append_parquet_files, assert_matches_sql, sorted_rows
from tillroll.catalog import PLANS
from tillroll.cli import SESSION_DEFAULTS, build_parser, main
from tillroll.sources.tables import Table


@pytest.fixture(autouse=True)
def restored_session(spark):
    yield
    for key in SESSION_DEFAULTS:
        spark.conf.unset(key)


def test_help_lists_every_query_and_job():
    assert set(PLANS) <= set(build_parser().format_help().split())


def test_options_are_parsed_to_parameter_types():
    options = build_parser().parse_args(
        ["promo_points", "data", "--until", "2021-02-28"]
    )
    assert options.until == date(2021, 2, 28)


@pytest.mark.parametrize(
    "arguments",
    [
        ["loyalty_reports_job", "data"],
        ["delivered_by_product", "data", "--rule", "whatever"],
    ],
)
def test_rejects_missing_output_dir_or_invalid_choice(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)


def test_query_result_is_printed_and_written(spark, odd_dir, tmp_path, capsys):
    main(["top_products", odd_dir, "--k", "3", "--output-dir", str(tmp_path)])
    assert "purchase_count" in capsys.readouterr().out
    assert Table(spark, str(tmp_path / "top_products")).read().count() == 3


def test_order_by_sorts_printed_rows(spark, odd_dir, capsys):
    main(["runner_success_rate", odd_dir, "--order-by", "runner_id"])
    runner_ids = re.findall(r"^\| *(\w+)\|", capsys.readouterr().out, re.MULTILINE)
    assert runner_ids == ["runner_id", "1", "2", "3", "4", "5", "99", "NULL"]


def test_user_config_overrides_session_defaults(spark, odd_dir):
    overridden_key, default_key = SESSION_DEFAULTS
    spark.conf.set(overridden_key, "1g")
    main(["items_ordered", odd_dir])
    assert (spark.conf.get(overridden_key), spark.conf.get(default_key)) == (
        "1g",
        SESSION_DEFAULTS[default_key],
    )


def test_job_writes_output_tables(spark, odd_dir, tmp_path):
    main(["clean_deliveries", odd_dir, "--output-dir", str(tmp_path), "--show", "0"])
    output_df = Table(spark, str(tmp_path / "deliveries")).read()
    assert_matches_sql(output_df, "clean_deliveries", odd_dir)


def test_accepts_business_rule_and_list_options(spark, tmp_path):
    tables = {
        "pizza_names": [(1, "Special")],
        "customer_orders": [(1, 1, 1, None, None, None)],
        "runner_orders": [(1, 1, "now", "2km", None, None)],
        "menu": [(1, "soup", 5)],
        "loyalty_members": [("A", date(2021, 1, 20)), ("B", date(2021, 1, 20))],
        "purchases": [("A", date(2021, 1, 1), 1), ("B", date(2021, 1, 1), 1)],
    }
    data_dir = append_parquet_files(tmp_path, tables)

    def run_query(name: str, *options: str) -> list[tuple]:
        main([name, data_dir, "--output-dir", str(tmp_path), "--show", "0", *options])
        return sorted_rows(Table(spark, str(tmp_path / name)).read())

    tariff = '{"prices": {"Special": 11.5}, "per_km": 0.25}'
    assert run_query("delivery_profit", "--tariff", tariff) == [(11.5, 0.5, 11)]
    scheme = '{"rate": 1, "bonus": {"soup": 3}}'
    assert run_query("promo_points", "--scheme", scheme, "--customers", "B") == [
        ("B", 15, 15)
    ]
