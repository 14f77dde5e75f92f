WITH spread AS (
    SELECT yearweek(week_date) < 202027 AS earlier, yearweek(week_date) AS week, sales,
        unnest(['region', 'platform', 'age_band', 'demographic', 'customer_type']) AS dimension,
        unnest([region, platform, age_band, demographic, customer_type]) AS value
    FROM ${clean_weekly_sales}
    -- 1 July 2020 lies in ISO week 27.
    WHERE yearweek(week_date) BETWEEN 202015 AND 202038 AND sales IS NOT NULL
), periods AS (
    SELECT dimension, value,
        coalesce(sum(sales) FILTER (earlier), 0)::BIGINT AS sales_before,
        coalesce(sum(sales) FILTER (NOT earlier), 0)::BIGINT AS sales_after,
        count(DISTINCT week) FILTER (earlier)::INT AS weeks_before,
        count(DISTINCT week) FILTER (NOT earlier)::INT AS weeks_after
    FROM spread
    GROUP BY ALL
)
SELECT *,
    exact_ratio(
        100 * (sales_after * weeks_before - sales_before * weeks_after),
        greatest(sales_before * weeks_after, 0)
    )::DECIMAL(21, 2) AS change_percentage
FROM periods
