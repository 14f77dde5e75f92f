WITH blocks AS (
    SELECT *, ((dayofyear(week_date) + 6) // 7)::INT AS block FROM ${clean_weekly_sales}
)
SELECT calendar_year, block AS week_number,
    sum(transactions)::BIGINT AS total_transactions, sum(sales)::BIGINT AS total_sales,
    count(*) FILTER (week(week_date) <> block) AS renumbered_rows
FROM blocks
GROUP BY calendar_year, block
