WITH deliveries AS ${clean_deliveries}
SELECT 'unknown_pizza' AS rule_name, count(*) AS bad_rows
FROM customer_orders ANTI JOIN pizza_names USING (pizza_id)
UNION ALL
SELECT 'unknown_topping', count(*) FROM ${clean_order_lines}
WHERE NOT list_has_all(ARRAY(SELECT topping_id::VARCHAR FROM pizza_toppings), exclusions || extras)
UNION ALL
SELECT 'not_dispatched', count(*) FROM customer_orders ANTI JOIN deliveries USING (order_id)
UNION ALL
SELECT 'no_lines', count(*) FROM deliveries ANTI JOIN customer_orders USING (order_id)
UNION ALL
SELECT 'repeated_order', count(*) FROM deliveries
WHERE order_id IN (SELECT order_id FROM deliveries GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'unknown_runner', count(*) FROM deliveries ANTI JOIN runners USING (runner_id)
UNION ALL
SELECT 'unreadable_pickup', count(*) FROM deliveries WHERE picked_up AND pickup_time IS NULL
UNION ALL
SELECT 'pickup_before_order', count(*) FROM deliveries
WHERE pickup_time < (
    SELECT min(order_time) FROM customer_orders WHERE order_id = deliveries.order_id
)
UNION ALL
SELECT 'rating_out_of_range', count(*) FROM rating_feed WHERE rating NOT BETWEEN 1 AND 5
