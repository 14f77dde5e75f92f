SELECT customer_id, pizza_name, count(*) AS pizzas_ordered
FROM customer_orders JOIN pizza_names USING (pizza_id)
GROUP BY ALL
