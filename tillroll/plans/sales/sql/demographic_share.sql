WITH totals AS (
    SELECT DISTINCT calendar_year, demographic,
        sum(sales) OVER (PARTITION BY calendar_year, demographic) AS part,
        sum(sales) OVER (PARTITION BY calendar_year) AS whole
    FROM ${clean_weekly_sales}
)
SELECT calendar_year, demographic, exact_ratio(100 * part, whole)::DECIMAL(21, 2) AS percentage
FROM totals
