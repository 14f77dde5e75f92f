SELECT platform, sum(transactions)::BIGINT AS total_transactions FROM weekly_sales GROUP BY ALL
