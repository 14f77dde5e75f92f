"""Test the weekly sales operators against hand-computed results for six rows."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from tests.support import sorted_rows
from tillroll.operators import sales
from tillroll.operators.cleansing import clean_weekly_sales

WEEKLY_SALES_ROWS = [
    (
        "31/12/18",
        "East",
        "Retail",
        "C1",
        "New",
        200,
        201,
    ),  # ISO week 1; average is exactly 1.005
    ("6/1/20", "East", "Retail", "F3", "New", 10, 300),
    ("6/1/20", "East", "Shopify", "null", "Guest", 4, 100),
    ("13/01/20", "West", "Retail", "C2", "Old", 1, 500),
    ("13/1/20", "West", "Retail", None, "Guest", 0, 100),
    ("28/12/20", "West", "Shopify", "X4", "New", 2, 50),  # ISO week 53
]


@pytest.fixture(scope="module")
def cleansed(raw) -> DataFrame:
    return clean_weekly_sales(raw("weekly_sales", WEEKLY_SALES_ROWS))


def test_cleansing_decodes_segments(cleansed):
    columns = "week_number", "segment", "age_band", "demographic", "avg_transaction"
    assert cleansed.select(*columns).collect() == [
        (1, "C1", "Young Adults", "Couples", Decimal("1.01")),
        (2, "F3", "Retirees", "Families", 30),
        (2, "unknown", "unknown", "unknown", 25),
        (3, "C2", "Middle Aged", "Couples", 500),
        (3, None, "unknown", "unknown", None),
        (53, "X4", "Retirees", "unknown", 25),
    ]


def test_block_week_numbering_starts_on_january_first(raw):
    block_weeks_df = clean_weekly_sales(
        raw("weekly_sales", WEEKLY_SALES_ROWS), weeks="blocks"
    )
    assert [row.week_number for row in block_weeks_df.collect()] == [53, 1, 1, 2, 2, 52]


def test_calendar_reports(cleansed):
    assert sorted_rows(sales.reporting_weekdays(cleansed)) == [("Monday   ",)]
    assert sales.missing_weeks(cleansed).collect() == [
        (week, 0) for week in range(4, 53)
    ]
    assert sales.missing_weeks(cleansed, first=3, last=5).collect() == [(4, 0), (5, 0)]


def test_totals(cleansed):
    assert sales.transactions_by_year(cleansed).collect() == [(2018, 200), (2020, 17)]
    assert sorted_rows(sales.transactions_by_platform(cleansed)) == [
        ("Retail", 211),
        ("Shopify", 6),
    ]
    assert sorted_rows(sales.sales_by_region_month(cleansed)) == [
        ("East", 1, 400),
        ("East", 12, 201),
        ("West", 1, 600),
        ("West", 12, 50),
    ]


def test_platform_share_denominator_includes_all_platforms(cleansed):
    shares = sales.platform_share(cleansed).collect()
    assert shares == [(2018, 12, 100, 0), (2020, 1, 90, 10), (2020, 12, 0, 100)]
    shopify_df = sales.platform_share(cleansed, platforms=["Shopify"])
    assert [row.shopify_percentage for row in shopify_df.collect()] == [0, 10, 100]


def test_demographic_share(cleansed):
    assert sales.demographic_share(cleansed).collect() == [
        (2018, "Couples", 100),
        (2020, "Couples", Decimal("47.62")),
        (2020, "Families", Decimal("28.57")),
        (2020, "unknown", Decimal("23.81")),
    ]


def test_top_segments_computes_shares_before_limit(cleansed):
    assert sales.top_segments(cleansed, k=2).collect() == [
        ("Middle Aged", "Couples", 500, Decimal("45.41")),
        ("Retirees", "Families", 300, Decimal("27.25")),
    ]


def test_average_transaction_reports_unweighted_and_weighted_means(cleansed):
    assert sales.average_transaction(cleansed).collect() == [
        (2018, "Retail", Decimal("1.01"), Decimal("1.01")),
        (2020, "Retail", 265, Decimal("81.82")),
        (2020, "Shopify", 25, 25),
    ]


def test_year_over_year_is_null_when_prior_year_is_missing(raw):
    rows = [
        (f"6/1/{year}", "East", None, None, None, 1, 100 + year)
        for year in (17, 19, 20)
    ]
    yoy_df = sales.sales_year_over_year(clean_weekly_sales(raw("weekly_sales", rows)))
    assert sorted_rows(
        yoy_df.select("calendar_year", "prior_year_sales", "growth_percentage")
    ) == sorted_rows(
        [(2017, None, None), (2019, None, None), (2020, 119, Decimal("0.84"))]
    )


def test_reporting_gap_spans_weeks_with_no_reports(raw):
    reports = [
        ("6/1/20", "East"),
        ("14/1/20", None),
        ("27/1/20", "West"),
        ("3/2/20", "East"),
    ]
    rows = [(day, region, None, None, None, None, None) for day, region in reports]
    gaps_df = sales.region_reporting_gaps(clean_weekly_sales(raw("weekly_sales", rows)))
    assert sorted_rows(gaps_df) == [("East", date(2020, 1, 13), date(2020, 1, 27), 2)]


def make_east_region_sales(raw, sales_by_date: dict[date, int]) -> DataFrame:
    rows = [
        (f"{day:%d/%m/%y}", "East", "Retail", "C1", "New", 1, amount)
        for day, amount in sales_by_date.items()
    ]
    return clean_weekly_sales(raw("weekly_sales", rows))


@pytest.mark.parametrize("weekday", [0, 2, 6])
def test_before_after_comparison_is_independent_of_cutoff_weekday(raw, weekday):
    monday = date(2020, 6, 29)
    sales_by_date = {monday + timedelta(weeks=n): 1000 for n in range(-15, 15)}
    sales_by_date[monday - timedelta(weeks=12) + timedelta(days=4)] = 1
    report_df = sales.sales_before_after(
        make_east_region_sales(raw, sales_by_date), monday + timedelta(weekday)
    )
    assert sorted_rows(report_df.filter("dimension = 'region'")) == [
        ("region", "East", 12_001, 12_000, 12, 12, Decimal("-0.01"))
    ]


def test_flags_weeks_below_half_or_above_twice_the_median(raw):
    weeks = [date(2020, 1, 6) + timedelta(weeks=n) for n in range(13)]
    boundary_sales = {weeks[2]: 49, weeks[5]: 201, weeks[8]: 50, weeks[11]: 200}
    sales_by_date = dict.fromkeys(weeks, 100) | boundary_sales
    outliers_df = sales.unusual_sales_weeks(make_east_region_sales(raw, sales_by_date))
    columns = "week_start", "total_sales", "typical_sales", "percentage_of_typical"
    assert sorted_rows(outliers_df.select(*columns)) == [
        (weeks[2], 49, 100, 49),
        (weeks[5], 201, 100, 201),
    ]


def test_sales_by_week_block_counts_renumbered_rows(cleansed):
    assert sorted_rows(sales.sales_by_week_block(cleansed)) == [
        (2018, 53, 200, 201, 1),
        (2020, 1, 14, 400, 2),
        (2020, 2, 1, 600, 2),
        (2020, 52, 2, 50, 1),
    ]


def test_subtotals_roll_up_to_one_grand_total(cleansed):
    assert sorted_rows(
        sales.sales_subtotals(cleansed.filter("calendar_year = 2020"))
    ) == [
        (3, 2020, "East", "Retail", 300, 10, 30),
        (3, 2020, "East", "Shopify", 100, 4, 25),
        (3, 2020, "West", "Retail", 600, 1, 600),
        (3, 2020, "West", "Shopify", 50, 2, 25),
        (2, 2020, "East", None, 400, 14, Decimal("28.57")),
        (2, 2020, "West", None, 650, 3, Decimal("216.67")),
        (1, 2020, None, None, 1050, 17, Decimal("61.76")),
        (0, None, None, None, 1050, 17, Decimal("61.76")),
    ]
