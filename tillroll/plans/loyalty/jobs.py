"""Batch job that builds and writes the loyalty reports from the raw tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import loyalty
from tillroll.operators.relational import join_reports
from tillroll.plans.feeds import Feeds
from tillroll.plans.loyalty.queries import PROMOTION_END
from tillroll.sources.tables import store_tables
from tillroll.sources.workspace import materialize, make_scratch_path


def loyalty_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date = PROMOTION_END,
    scheme: loyalty.PointsScheme = loyalty.STANDARD_SCHEME,
    customers: Sequence[str] | None = None,
) -> DataFrame:
    """Write the ten loyalty reports, and return each customer's spend, visit days and points.

    Purchases are scanned once. ``customers`` filters only the ``promo_points`` report.
    """
    output_dir = output_dir or make_scratch_path(spark, "loyalty-reports")
    feeds = Feeds(spark, data_dir)
    menu, members = feeds.menu, feeds.members
    units = materialize(feeds.units, "units")
    priced_purchases = loyalty.priced_purchases(units, menu, scheme)
    visits = materialize(loyalty.aggregate_daily_visits(priced_purchases), "visits")
    reports = {
        "customer_spend": loyalty.customer_spend(visits),
        "visit_days": loyalty.visit_days(visits),
        "loyalty_points": loyalty.loyalty_points(visits),
        "spend_before_joining": loyalty.spend_before_joining(visits, members),
        "promo_points": loyalty.promo_points(visits, members, until, customers),
        "top_products": loyalty.top_products(units, menu),
        "customer_favourites": loyalty.customer_favourites(units, menu),
        "first_purchases": loyalty.first_purchases(units, menu),
        "first_purchase_as_member": loyalty.first_purchase_as_member(
            units, menu, members
        ),
        "last_purchase_before_joining": loyalty.last_purchase_before_joining(
            units, menu, members
        ),
    }
    stored_reports = store_tables(spark, output_dir, reports)
    summary = [
        stored_reports[name]
        for name in ("customer_spend", "visit_days", "loyalty_points")
    ]
    return join_reports(summary, "customer_id")
