SELECT (3 - grouping(calendar_year) - grouping(region) - grouping(platform))::INT AS depth,
    calendar_year, region, platform,
    sum(sales)::BIGINT AS total_sales, sum(transactions)::BIGINT AS total_transactions,
    exact_ratio(sum(sales), sum(transactions))::DECIMAL(21, 2) AS transaction_size
FROM ${clean_weekly_sales}
GROUP BY ROLLUP (calendar_year, region, platform)
