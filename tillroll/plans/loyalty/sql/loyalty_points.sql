SELECT customer_id, sum(price::BIGINT * if(product_name = 'sushi', 20, 10))::BIGINT AS total_points
FROM purchases LEFT JOIN menu USING (product_id)
GROUP BY ALL
