WITH deliveries AS ${clean_deliveries}, workload AS (
    SELECT runner_id, count(order_id) AS assignments,
        count(*) FILTER (ok_lenient) AS successful,
        count(*) FILTER (picked_up) AS trips,
        coalesce(sum(distance_km) FILTER (picked_up), 0)::DECIMAL(22, 3) AS total_km
    FROM runners LEFT JOIN deliveries USING (runner_id)
    GROUP BY ALL
), rated AS (
    SELECT runner_id, count(*) AS votes, sum(rating) AS stars
    FROM (SELECT DISTINCT runner_id, order_id FROM deliveries WHERE picked_up)
    JOIN rating_feed USING (order_id)
    WHERE rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT workload.*, (0.30 * total_km)::DECIMAL(28, 5) AS pay, coalesce(votes, 0) AS ratings,
    exact_ratio(stars, votes)::DECIMAL(3, 2) AS avg_rating
FROM workload LEFT JOIN rated USING (runner_id)
