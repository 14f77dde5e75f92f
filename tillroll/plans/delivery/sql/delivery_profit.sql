SELECT sum(list_price)::BIGINT AS total_revenue,
    (0.30 * sum(distance_km))::DECIMAL(28, 5) AS total_runner_payment,
    (total_revenue - total_runner_payment)::DECIMAL(28, 5) AS profit
FROM ${priced_orders} JOIN ${clean_deliveries} USING (order_id)
WHERE picked_up
