WITH days AS (
    SELECT pickup_time::DATE AS pickup_date, count(*) AS trips,
        sum(list_price + extras)::BIGINT AS revenue,
        sum(0.30 * coalesce(distance_km, 0))::DECIMAL(28, 5) AS runner_payment,
        (revenue - runner_payment)::DECIMAL(28, 5) AS profit
    FROM ${priced_orders} JOIN ${clean_deliveries} USING (order_id)
    WHERE pickup_time IS NOT NULL
    GROUP BY pickup_date
)
SELECT *, sum(profit) OVER (ORDER BY pickup_date)::DECIMAL(28, 5) AS cumulative_profit FROM days
