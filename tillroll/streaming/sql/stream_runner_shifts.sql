WITH pickups AS (
    SELECT *, pickup_time > lag(pickup_time) OVER in_order + INTERVAL 120 MINUTE AS after_break
    FROM ${clean_deliveries}
    WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY runner_id ORDER BY pickup_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER in_order AS breaks
    FROM pickups
    WINDOW in_order AS (PARTITION BY runner_id ORDER BY pickup_time)
)
SELECT runner_id, min(pickup_time) AS shift_start, max(pickup_time) AS shift_end,
    count(*) AS pickups, sum(coalesce(distance_km, 0))::DECIMAL(22, 3) AS total_km
FROM numbered
GROUP BY runner_id, breaks
