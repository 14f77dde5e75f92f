WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_visits
    FROM (SELECT DISTINCT * FROM purchases SEMI JOIN menu USING (product_id))
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS visits_together,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM held)
        / (a.product_visits * b.product_visits) AS lift
FROM held AS a JOIN held AS b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.product_visits, b.product_visits
