SELECT customer_id, count(*) AS total_items, sum(price)::BIGINT AS total_spent
FROM purchases JOIN menu USING (product_id) JOIN loyalty_members USING (customer_id)
WHERE order_date < join_date
GROUP BY ALL
