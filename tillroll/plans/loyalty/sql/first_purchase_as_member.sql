WITH first_day AS (
    SELECT * FROM purchases JOIN loyalty_members USING (customer_id)
    WHERE order_date >= join_date
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date) = 1
)
SELECT customer_id, product_name FROM first_day JOIN menu USING (product_id)
