SELECT calendar_year, sum(transactions)::BIGINT AS total_transactions
FROM ${clean_weekly_sales}
GROUP BY ALL
