SELECT pizza_id, pizza_name, count(*) AS pizzas_delivered
FROM ${line_dispatch_pairs} JOIN pizza_names USING (pizza_id)
WHERE ok_strict
GROUP BY ALL
