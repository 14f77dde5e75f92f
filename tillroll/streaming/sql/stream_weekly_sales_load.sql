SELECT calendar_year, month_number, platform, count(*) AS loaded_rows,
    sum(transactions)::BIGINT AS total_transactions, sum(sales)::BIGINT AS total_sales
FROM ${clean_weekly_sales}
GROUP BY ALL
