WITH months AS (
    SELECT region, platform, calendar_year, month_number, sum(sales)::BIGINT AS total_sales
    FROM ${clean_weekly_sales}
    WHERE week_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT months.*, earlier.total_sales AS prior_year_sales
    FROM months LEFT JOIN months AS earlier
        ON earlier.region IS NOT DISTINCT FROM months.region
        AND earlier.platform IS NOT DISTINCT FROM months.platform
        AND earlier.month_number = months.month_number
        AND earlier.calendar_year = months.calendar_year - 1
)
SELECT *,
    exact_ratio(100 * (total_sales::HUGEINT - prior_year_sales), greatest(prior_year_sales, 0))
        ::DECIMAL(21, 2) AS growth_percentage
FROM compared
