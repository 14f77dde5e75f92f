WITH days AS (
    SELECT customer_id, order_date,
        sum(base_points * product_factor * welcome_factor)::BIGINT AS points_earned
    FROM ${valued_purchases}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(points_earned) OVER (PARTITION BY customer_id ORDER BY order_date)::BIGINT AS balance
FROM days
