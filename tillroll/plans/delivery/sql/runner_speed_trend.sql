WITH monthly AS (
    SELECT runner_id, date_trunc('month', pickup_time)::DATE AS pickup_month, count(*) AS trips,
        exact_ratio(60 * sum(distance_km), sum(duration_min))::DECIMAL(18, 2) AS speed_km_per_hour
    FROM ${clean_deliveries}
    WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL
        AND distance_km IS NOT NULL AND duration_min > 0
    GROUP BY runner_id, pickup_month
)
SELECT *, (speed_km_per_hour - lag(speed_km_per_hour) OVER career)::DECIMAL(18, 2) AS speed_change
FROM monthly
WINDOW career AS (PARTITION BY runner_id ORDER BY pickup_month)
