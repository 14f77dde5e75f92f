WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_time) AS place FROM customer_orders
), waits AS (
    SELECT runner_id, place, (epoch_us(pickup_time) - epoch_us(order_time)) / 60e6 AS wait
    FROM numbered JOIN ${clean_deliveries} USING (order_id)
    WHERE picked_up
)
SELECT runner_id, avg(wait) AS avg_pickup_time,
    avg(wait) FILTER (place = 1) AS avg_pickup_time_per_trip
FROM waits
GROUP BY ALL
