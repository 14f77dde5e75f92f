WITH totals AS (
    SELECT DISTINCT age_band, demographic,
        sum(sales) OVER (PARTITION BY age_band, demographic) AS part,
        sum(sales) OVER () AS whole
    FROM ${clean_weekly_sales}
    WHERE platform = 'Retail'
)
SELECT age_band, demographic, part::BIGINT AS total_sales,
    exact_ratio(100 * part, whole)::DECIMAL(21, 2) AS percentage
FROM totals
ORDER BY part DESC NULLS FIRST, age_band, demographic
LIMIT 5
