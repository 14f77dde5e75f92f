WITH orders AS (
    SELECT order_id, count(*) AS x, min(order_time) AS placed FROM customer_orders GROUP BY ALL
), points AS (
    SELECT x, (epoch_us(pickup_time) - epoch_us(placed)) / 60e6 AS y
    FROM orders JOIN ${clean_deliveries} USING (order_id)
)
SELECT count(*) AS observations,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS minutes_per_pizza,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS base_minutes,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM points
WHERE y IS NOT NULL
