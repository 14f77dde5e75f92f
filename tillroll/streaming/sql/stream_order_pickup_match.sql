SELECT order_id, pizza_id, runner_id, order_time, pickup_time, wait_micros / 60e6 AS wait_minutes
FROM ${line_dispatch_pairs}
WHERE pickup_time BETWEEN order_time AND order_time + INTERVAL 2 HOUR
