-- One row per order with a named pizza: the list price and the number of extras of those pizzas.
SELECT order_id,
    sum(coalesce(MAP {'Meatlovers': 12, 'Vegetarian': 10}[pizza_name], 0)) AS list_price,
    sum(len(extras)) AS extras
FROM ${clean_order_lines} JOIN pizza_names USING (pizza_id)
GROUP BY ALL
