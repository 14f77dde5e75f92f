WITH months AS (
    SELECT calendar_year, month_number, sum(sales) AS total,
        coalesce(sum(sales) FILTER (platform = 'Retail'), 0) AS retail,
        coalesce(sum(sales) FILTER (platform = 'Shopify'), 0) AS shopify
    FROM ${clean_weekly_sales}
    GROUP BY ALL
)
SELECT calendar_year, month_number,
    exact_ratio(100 * retail, total)::DECIMAL(21, 2) AS retail_percentage,
    exact_ratio(100 * shopify, total)::DECIMAL(21, 2) AS shopify_percentage
FROM months
