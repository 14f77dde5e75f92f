WITH last_day AS (
    SELECT * FROM purchases JOIN loyalty_members USING (customer_id)
    WHERE order_date < join_date
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC) = 1
)
SELECT customer_id, product_name FROM last_day JOIN menu USING (product_id)
