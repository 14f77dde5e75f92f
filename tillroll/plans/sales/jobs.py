"""Jobs that cleanse and store weekly sales and build reports from the stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators import cleansing, sales
from tillroll.operators.cleansing import WeekNumbering
from tillroll.plans.feeds import Feeds
from tillroll.sources.tables import Table, store_tables
from tillroll.sources.workspace import make_scratch_path


def get_sales_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the ``clean_weekly_sales`` table, partitioned by year to allow partition pruning."""
    return Table(
        spark, f"{output_dir}/clean_weekly_sales", partition_by=["calendar_year"]
    )


def clean_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: WeekNumbering = "iso",
) -> DataFrame:
    """Store the weekly sales with calendar columns, decoded segments and transaction size."""
    output_dir = output_dir or make_scratch_path(spark, "weekly-sales")
    cleansed_df = cleansing.clean_weekly_sales(
        Feeds(spark, data_dir).weekly_sales, weeks
    )
    return get_sales_table(spark, output_dir).replace(cleansed_df)


def weekly_sales_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    platforms: Sequence[str] = sales.MAIN_PLATFORMS,
) -> DataFrame:
    """Store the cleansed sales and nine reports; return transactions by year and by platform."""
    output_dir = output_dir or make_scratch_path(spark, "sales-reports")
    cleansed_df = clean_weekly_sales(spark, data_dir, output_dir)
    reports = {
        "reporting_weekdays": sales.reporting_weekdays(cleansed_df),
        "missing_weeks": sales.missing_weeks(cleansed_df),
        "transactions_by_year": sales.transactions_by_year(cleansed_df),
        "transactions_by_platform": sales.transactions_by_platform(cleansed_df),
        "sales_by_region_month": sales.sales_by_region_month(cleansed_df),
        "platform_share": sales.platform_share(cleansed_df, platforms),
        "demographic_share": sales.demographic_share(cleansed_df),
        "top_segments": sales.top_segments(cleansed_df),
        "average_transaction": sales.average_transaction(cleansed_df),
    }
    stored = store_tables(spark, output_dir, reports)
    by_year_df = stored["transactions_by_year"].withColumn("report", lit("by_year"))
    by_platform_df = stored["transactions_by_platform"].withColumn(
        "report", lit("by_platform")
    )
    return by_year_df.unionByName(by_platform_df, allowMissingColumns=True).select(
        "report", "calendar_year", "platform", "total_transactions"
    )
