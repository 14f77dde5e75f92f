WITH statuses AS (
    SELECT order_id, ok_strict, ok_lenient, picked_up FROM ${clean_deliveries}
), dispatched AS (
    SELECT ok_strict, ok_lenient, picked_up,
        count(*) AS dispatch_rows, count(DISTINCT order_id) AS order_count
    FROM statuses
    GROUP BY ALL
), ordered AS (
    SELECT ok_strict, ok_lenient, picked_up, count(customer_orders.order_id) AS pizza_count
    FROM (SELECT DISTINCT * FROM statuses) LEFT JOIN customer_orders USING (order_id)
    GROUP BY ALL
)
SELECT * FROM dispatched JOIN ordered USING (ok_strict, ok_lenient, picked_up)
