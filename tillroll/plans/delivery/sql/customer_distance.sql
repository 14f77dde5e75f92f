WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id) AS place FROM customer_orders
), rides AS (
    SELECT customer_id, distance_km AS km, if(place = 1, distance_km, NULL) AS trip_km
    FROM numbered JOIN ${clean_deliveries} USING (order_id)
    WHERE distance_km IS NOT NULL
)
SELECT customer_id,
    exact_ratio(sum(km), count(km))::DECIMAL(18, 2) AS avg_distance_km,
    exact_ratio(sum(trip_km), count(trip_km))::DECIMAL(18, 2) AS avg_distance_km_per_trip
FROM rides
GROUP BY customer_id
