SELECT customer_id,
    sum(base_points * product_factor * welcome_factor)::BIGINT AS total_points,
    sum(base_points * greatest(product_factor, welcome_factor))::BIGINT AS total_points_unstacked
FROM ${valued_purchases} SEMI JOIN loyalty_members USING (customer_id)
WHERE order_date <= DATE '2021-01-31'
GROUP BY ALL
