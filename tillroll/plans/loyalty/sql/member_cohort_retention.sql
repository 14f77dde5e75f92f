WITH members AS (
    SELECT *, date_trunc('month', join_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
    FROM loyalty_members
), activity AS (
    SELECT cohort_month, date_diff('month', join_date, order_date)::INT AS months_since_joining,
        cohort_size, count(DISTINCT customer_id) AS active_members
    FROM members JOIN purchases USING (customer_id)
    WHERE order_date >= join_date
    GROUP BY ALL
)
SELECT *, exact_ratio(100 * active_members, cohort_size)::DECIMAL(5, 2) AS retention_percentage
FROM activity
