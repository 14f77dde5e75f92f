SELECT order_id,
    pizza_name || ': ' || (
        SELECT string_agg(if(n > 1, n || 'x', '') || topping_name, ', ' ORDER BY topping_name)
        FROM (
            SELECT topping_name, count(*) AS n
            FROM (SELECT unnest(portions) AS entry) JOIN ${listed_toppings} USING (entry)
            GROUP BY topping_name
        )
    ) AS ingredients_list
FROM ${portioned_lines} JOIN pizza_names USING (pizza_id) SEMI JOIN pizza_recipes USING (pizza_id)
