-- Every order line with every dispatch row of its order.
SELECT *, epoch_us(pickup_time) - epoch_us(order_time) AS wait_micros
FROM ${clean_order_lines} JOIN ${clean_deliveries} USING (order_id)
