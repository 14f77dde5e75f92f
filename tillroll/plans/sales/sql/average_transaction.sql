SELECT calendar_year, platform,
    exact_ratio(sum(avg_transaction), count(avg_transaction))::DECIMAL(21, 2)
        AS avg_transaction_size,
    exact_ratio(sum(sales), sum(transactions))::DECIMAL(21, 2) AS weighted_transaction_size
FROM ${clean_weekly_sales}
GROUP BY ALL
