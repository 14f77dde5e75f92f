WITH ordered AS (
    SELECT order_id, count(*) AS pizzas, min(order_time) AS order_time
    FROM customer_orders
    GROUP BY ALL
), dispatched AS (
    SELECT order_id, min(pickup_time) AS pickup_time, bool_or(ok_lenient) AS stands,
        bool_or(ok_lenient AND picked_up) AS collected
    FROM ${clean_deliveries}
    GROUP BY ALL
), rated AS (
    SELECT order_id,
        first(rating ORDER BY rating_time DESC NULLS LAST, rating DESC)
            FILTER (rating BETWEEN 1 AND 5) AS rating
    FROM rating_feed
    GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN collected THEN 'picked_up'
        WHEN stands THEN 'assigned'
        WHEN NOT stands THEN 'cancelled'
        WHEN pizzas > 0 THEN 'waiting'
        ELSE 'unknown'
    END AS status,
    coalesce(pizzas, 0) AS pizzas, order_time, pickup_time, rating
FROM ordered FULL JOIN dispatched USING (order_id) FULL JOIN rated USING (order_id)
WHERE order_id IS NOT NULL
