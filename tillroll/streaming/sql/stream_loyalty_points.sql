SELECT customer_id, count(*) AS total_items,
    sum(base_points * product_factor * welcome_factor)::BIGINT AS total_points,
    max(order_date) AS last_order_date
FROM ${valued_purchases}
WHERE customer_id IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
