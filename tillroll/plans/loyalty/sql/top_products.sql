SELECT product_name, count(*) AS purchase_count
FROM purchases JOIN menu USING (product_id)
GROUP BY ALL
ORDER BY purchase_count DESC, product_name NULLS LAST
LIMIT 1
