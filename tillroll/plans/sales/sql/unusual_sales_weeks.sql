WITH weeks AS (
    SELECT region, platform, date_trunc('week', week_date)::DATE AS week_start,
        sum(sales)::BIGINT AS total_sales
    FROM ${clean_weekly_sales}
    WHERE sales IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT weeks.*, quantile_disc(nearby.total_sales, 0.5) AS typical_sales
    FROM weeks JOIN weeks AS nearby USING (region, platform)
    WHERE abs(weeks.week_start - nearby.week_start) <= 28
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, exact_ratio(100 * total_sales, typical_sales)::DECIMAL(21, 2) AS percentage_of_typical
FROM compared
WHERE typical_sales > 0 AND (2 * total_sales < typical_sales OR total_sales > 2 * typical_sales)
