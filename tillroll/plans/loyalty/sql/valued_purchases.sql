-- The purchases of menu products, each with the two factors that can double its points.
SELECT customer_id, order_date, price,
    price::BIGINT * 10 AS base_points,
    if(product_name = 'sushi', 2, 1) AS product_factor,
    if(order_date - join_date BETWEEN 0 AND 6, 2, 1) AS welcome_factor
FROM purchases JOIN menu USING (product_id) LEFT JOIN loyalty_members USING (customer_id)
