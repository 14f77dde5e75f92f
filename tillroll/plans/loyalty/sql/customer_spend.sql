SELECT customer_id, sum(price)::BIGINT AS total_revenue
FROM purchases LEFT JOIN menu USING (product_id)
GROUP BY ALL
