SELECT runner_id, order_id,
    exact_ratio(60 * distance_km, duration_min)::DECIMAL(18, 2) AS speed_km_per_hour
FROM ${clean_deliveries}
WHERE distance_km IS NOT NULL AND duration_min IS NOT NULL
