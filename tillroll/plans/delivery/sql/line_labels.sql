SELECT order_id,
    pizza_name || concat(
        (SELECT ' - Exclude ' || string_agg(DISTINCT topping_name, ', ' ORDER BY topping_name)
            FROM pizza_toppings WHERE list_contains(exclusions, topping_id::VARCHAR)),
        (SELECT ' - Extra ' || string_agg(DISTINCT topping_name, ', ' ORDER BY topping_name)
            FROM pizza_toppings WHERE list_contains(extras, topping_id::VARCHAR))
    ) AS order_item
FROM ${clean_order_lines} JOIN pizza_names USING (pizza_id)
