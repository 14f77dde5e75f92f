"""Weekly sales reports. ``sales`` is the output of ``cleansing.clean_weekly_sales``.

Every report aggregates first, so its windows process a few rows per year, month or week rather
than the full table. Rows with an unparseable date form a null period unless stated otherwise.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    bit_count,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc_nulls_first,
    explode,
    floor,
    grouping_id,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    unix_date,
    weekday,
    weekofyear,
    when,
)

from tillroll.functions.dates import week_block, week_start, weekday_name
from tillroll.functions.numbers import percentage, rounded_ratio, sum_where
from tillroll.operators.relational import select_with_pushdown_barrier

# The platforms whose shares are reported, and the key columns of a weekly time series.
MAIN_PLATFORMS = ("Retail", "Shopify")
SERIES = ("region", "platform")


def reporting_weekdays(sales: DataFrame) -> DataFrame:
    """Return the distinct days of the week that occur in ``week_date``."""
    weekdays = sales.select(weekday("week_date").alias("weekday")).distinct()
    return weekdays.select(weekday_name(col("weekday")).alias("day_of_week"))


def missing_weeks(sales: DataFrame, first: int = 1, last: int = 52) -> DataFrame:
    """Return the week numbers from ``first`` to ``last`` that are missing from every year.

    The gaps are certain only if ``undated_rows``, the number of unparseable dates, is 0.
    """
    observed = sales.agg(
        collect_set("week_number").alias("weeks"),
        count_if(col("week_number").isNull()).alias("undated_rows"),
    )
    missing = array_except(sequence(lit(first), lit(last)), "weeks")
    return observed.select(explode(missing).alias("week_number"), "undated_rows")


def transactions_by_year(sales: DataFrame) -> DataFrame:
    """Sum transactions per calendar year."""
    return _sorted(
        sales.groupBy("calendar_year").agg(_total("transactions")), "calendar_year"
    )


def transactions_by_platform(sales: DataFrame) -> DataFrame:
    """Sum transactions per platform."""
    return sales.groupBy("platform").agg(_total("transactions"))


def sales_by_region_month(sales: DataFrame) -> DataFrame:
    """Sum sales per region and calendar month across all years."""
    return sales.groupBy("region", "month_number").agg(_total("sales"))


def platform_share(
    sales: DataFrame, platforms: Sequence[str] = MAIN_PLATFORMS
) -> DataFrame:
    """Return one column for each of ``platforms`` with its percentage of all monthly sales."""

    def compute_share(platform: str) -> Column:
        platform_sales = sum_where(col("platform") == platform, "sales")
        return percentage(platform_sales, F.sum("sales")).alias(
            f"{platform.lower()}_percentage"
        )

    group_cols = ("calendar_year", "month_number")
    return _sorted(
        sales.groupBy(*group_cols).agg(*map(compute_share, platforms)), *group_cols
    )


def demographic_share(sales: DataFrame) -> DataFrame:
    """Return each demographic's percentage of annual sales."""
    group_cols = ("calendar_year", "demographic")
    year_total = F.sum("total_sales").over(Window.partitionBy("calendar_year"))
    share = percentage(col("total_sales"), year_total).alias("percentage")
    return _sorted(
        sales.groupBy(*group_cols).agg(_total("sales")).select(*group_cols, share),
        *group_cols,
    )


def top_segments(sales: DataFrame, platform: str = "Retail", k: int = 5) -> DataFrame:
    """Return the top ``k`` age and demographic segments by sales on a platform.

    Percentages are relative to all segments, of which there are at most twelve. A segment with
    null total sales sorts first so that it is not overlooked.
    """
    platform_total = F.sum("total_sales").over(Window.partitionBy())
    return (
        sales.filter(col("platform") == platform)
        .groupBy("age_band", "demographic")
        .agg(_total("sales"))
        .withColumn("percentage", percentage(col("total_sales"), platform_total))
        .orderBy(desc_nulls_first("total_sales"), "age_band", "demographic")
        .limit(k)
    )


def average_transaction(sales: DataFrame) -> DataFrame:
    """Return the unweighted and weighted average transaction size per year and platform.

    ``avg_transaction_size`` is the mean of the per-row averages, so weeks count equally regardless
    of volume. ``weighted_transaction_size`` is the true average: sales divided by transactions.
    """
    group_cols = ("calendar_year", "platform")
    unweighted_avg = rounded_ratio(F.sum("avg_transaction"), count("avg_transaction"))
    weighted_avg = rounded_ratio(F.sum("sales"), F.sum("transactions"))
    averages = sales.groupBy(*group_cols).agg(
        unweighted_avg.alias("avg_transaction_size"),
        weighted_avg.alias("weighted_transaction_size"),
    )
    return _sorted(averages, *group_cols)


def sales_by_week_block(sales: DataFrame) -> DataFrame:
    """Return totals per seven-day block from 1 January, and count rows whose ISO week differs."""
    block_number = week_block(col("week_date"))
    totals = sales.groupBy("calendar_year", block_number.alias("week_number")).agg(
        _total("transactions"),
        _total("sales"),
        count_if(weekofyear("week_date") != block_number).alias("renumbered_rows"),
    )
    return _sorted(totals, "calendar_year", "week_number")


def monthly_platform_totals(
    sales: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Sum row counts, transactions and sales per month and platform, plus any ``prior_totals``."""
    group_cols = ("calendar_year", "month_number", "platform")
    measures = {
        "loaded_rows": lit(1),
        "total_transactions": col("transactions"),
        "total_sales": col("sales"),
    }
    partial_totals = sales.select(
        *group_cols, *(expr.alias(name) for name, expr in measures.items())
    )
    if prior_totals is not None:
        partial_totals = partial_totals.unionByName(prior_totals)
    return partial_totals.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def sales_year_over_year(sales: DataFrame) -> DataFrame:
    """Compare monthly sales per region and platform year over year, excluding undated rows."""
    month_window = Window.partitionBy("region", "platform", "month_number").orderBy(
        "calendar_year"
    )
    total = col("total_sales")
    prior = col("prior_year_sales")
    growth = percentage(total.cast("decimal(20,0)") - prior, prior)
    group_cols = ("region", "platform", "calendar_year", "month_number")
    return (
        select_with_pushdown_barrier(sales, *group_cols, "sales")
        .dropna(subset=["calendar_year"])
        .groupBy(*group_cols)
        .agg(_total("sales"))
        .withColumn(
            "prior_year_sales", F.sum(total).over(month_window.rangeBetween(-1, -1))
        )
        .withColumn("growth_percentage", when(prior > 0, growth))
    )


def sales_subtotals(sales: DataFrame) -> DataFrame:
    """Roll up totals from year, region and platform (``depth`` 3) to a grand total (0)."""
    levels = ("calendar_year", "region", "platform")
    agg_exprs = _total("sales"), _total("transactions")
    # A rollup duplicates its input per grouping set, so pre-aggregate to the finest grain first.
    base_totals = sales.groupBy(*levels).agg(
        F.sum("sales").alias("sales"), F.sum("transactions").alias("transactions")
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    subtotals = base_totals.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        depth, *agg_exprs
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = base_totals.agg(lit(0).alias("depth"), *agg_exprs)
    transaction_size = rounded_ratio(col("total_sales"), col("total_transactions"))
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth",
        *levels,
        "total_sales",
        "total_transactions",
        transaction_size.alias("transaction_size"),
    )


def region_reporting_gaps(sales: DataFrame) -> DataFrame:
    """Return ranges of weeks in which a region reported no sales but other regions did.

    Only gaps between the region's first and last reported weeks are included.
    """
    region_weeks = sales.select(
        "region", week_start(col("week_date")).alias("week")
    ).distinct()
    region_weeks = select_with_pushdown_barrier(region_weeks, "*").dropna(
        subset=["week"]
    )
    # Two-digit years span a century, so this unpartitioned window has at most about 5,200 rows.
    calendar_window = Window.orderBy("week")
    calendar = (
        region_weeks.select("week")
        .distinct()
        .withColumn("number", row_number().over(calendar_window))
        .withColumn("week_before", lag("week").over(calendar_window))
        .withColumn("week_after", lead("week").over(calendar_window))
    )
    region_window = Window.partitionBy("region").orderBy("number")
    return (
        region_weeks.dropna(subset=["region"])
        .join(broadcast(calendar), "week")
        .select(
            "region",
            lag("week_after").over(region_window).alias("first_missing"),
            col("week_before").alias("last_missing"),
            (col("number") - lag("number").over(region_window) - 1).alias(
                "weeks_missing"
            ),
        )
        .filter(col("weeks_missing") > 0)
    )


def weekly_series(sales: DataFrame) -> DataFrame:
    """Sum sales per region, platform and week (starting Monday).

    Rows with a null region, platform, date or sales value are dropped.
    """
    week = week_start(col("week_date")).alias("week_start")
    complete_rows = select_with_pushdown_barrier(sales, *SERIES, week, "sales").dropna()
    return complete_rows.groupBy(*SERIES, "week_start").agg(_total("sales"))


def unusual_sales_weeks(
    sales: DataFrame, factor: float = 2.0, radius_weeks: int = 4
) -> DataFrame:
    """Return outlier weeks whose sales differ from the rolling median by more than ``factor`` times.

    Outliers can indicate partial or duplicate loads. ``typical_sales`` is the lower median of the
    series within ``radius_weeks`` on either side. A week is returned only if most weeks in that
    window were reported and the median is positive.
    """
    series_window = Window.partitionBy(*SERIES).orderBy(unix_date("week_start"))
    total = col("total_sales")
    median = col("typical_sales")
    window_totals = col("nearby")
    return (
        weekly_series(sales)
        .withColumn(
            "nearby",
            collect_list(total).over(
                series_window.rangeBetween(-7 * radius_weeks, 7 * radius_weeks)
            ),
        )
        .withColumn(
            "typical_sales",
            sort_array(window_totals)[floor((size(window_totals) - 1) / 2)],
        )
        .filter((size(window_totals) > radius_weeks) & (median > 0))
        .filter((total * factor < median) | (total > median * factor))
        .withColumn("percentage_of_typical", percentage(total, median))
        .drop("nearby")
    )


def sales_before_after(
    sales: DataFrame, change_date: date, weeks: int = 12
) -> DataFrame:
    """Compare sales in the ``weeks`` before and after ``change_date`` to show impact by dimension.

    Both periods are whole weeks starting Monday; the week containing ``change_date`` begins the
    after period. There is one row per dimension value with sales in either period. Weeks may be
    missing, so ``change_percentage`` compares average sales per reported week.
    """
    dimensions = ["region", "platform", "age_band", "demographic", "customer_type"]
    day_offset = datediff("week_date", week_start(lit(change_date)))
    is_before = col("earlier")
    periods = {"before": is_before, "after": ~is_before}
    scaled_before = col("sales_before").cast("decimal(19,0)") * col("weeks_after")
    scaled_after = col("sales_after").cast("decimal(19,0)") * col("weeks_before")
    return (
        select_with_pushdown_barrier(
            sales.dropna(subset=["sales"]), *dimensions, "week_date", "sales"
        )
        .filter(day_offset.between(-7 * weeks, 7 * weeks - 1))
        .withColumns({"earlier": day_offset < 0, "week": week_start(col("week_date"))})
        .groupBy(*dimensions, "earlier", "week")
        .agg(F.sum("sales").alias("sales"))
        .unpivot(["earlier", "week", "sales"], dimensions, "dimension", "value")
        .groupBy("dimension", "value")
        .agg(
            *(
                sum_where(in_period, "sales").alias(f"sales_{name}")
                for name, in_period in periods.items()
            ),
            *(
                size(collect_set(when(in_period, col("week")))).alias(f"weeks_{name}")
                for name, in_period in periods.items()
            ),
        )
        .withColumn(
            "change_percentage",
            when(
                scaled_before > 0,
                percentage(scaled_after - scaled_before, scaled_before),
            ),
        )
    )


def _total(column: str) -> Column:
    return F.sum(column).alias(f"total_{column}")


def _sorted(report: DataFrame, *columns: str) -> DataFrame:
    return report.orderBy(*map(asc_nulls_last, columns))
