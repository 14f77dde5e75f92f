SELECT (max(duration_min) - min(duration_min))::DECIMAL(12, 3) AS delivery_time_difference
FROM ${clean_deliveries}
