SELECT region, month_number, sum(sales)::BIGINT AS total_sales
FROM ${clean_weekly_sales}
GROUP BY ALL
