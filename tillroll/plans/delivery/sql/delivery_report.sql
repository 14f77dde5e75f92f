WITH ratings AS (
    SELECT order_id, rating FROM rating_feed WHERE coalesce(rating, 1) BETWEEN 1 AND 5
), combined AS (
    SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time,
        wait_micros, distance_km, duration_min, count(pizza_id) AS total_pizzas
    FROM ${line_dispatch_pairs} LEFT JOIN ratings USING (order_id)
    WHERE picked_up
    GROUP BY ALL
)
SELECT customer_id, order_id, runner_id, rating, order_time, pickup_time,
    exact_ratio(wait_micros, 60000000)::DECIMAL(18, 2) AS time_between_order_pickup_mins,
    duration_min AS delivery_duration_mins,
    exact_ratio(60 * distance_km, duration_min)::DECIMAL(18, 2) AS avg_speed_km_per_hour,
    total_pizzas
FROM combined
