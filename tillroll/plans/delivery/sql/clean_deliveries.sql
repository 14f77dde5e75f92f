SELECT order_id, runner_id,
    CASE
        WHEN regexp_full_match(pickup_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND pickup_time >= '0001'
        THEN try_cast(pickup_time AS TIMESTAMP)
    END AS pickup_time,
    try_cast(regexp_replace(distance, '[^0-9.]', '', 'g') AS DECIMAL(12, 3)) AS distance_km,
    try_cast(regexp_replace(duration, '[^0-9.]', '', 'g') AS DECIMAL(12, 3)) AS duration_min,
    coalesce(cancellation, '') = '' AS ok_strict,
    coalesce(cancellation, '') IN ('', 'null') AS ok_lenient,
    coalesce(runner_orders.pickup_time, 'null') <> 'null' AS picked_up
FROM runner_orders
