WITH merged AS (
    SELECT order_id, pizza_id,
        flatten(list(exclusions)) AS exclusions, flatten(list(extras)) AS extras
    FROM ${clean_order_lines}
    GROUP BY ALL
)
SELECT order_id,
    pizza_name || concat(
        (SELECT ' - Exclude ' || string_agg(DISTINCT topping_name, ', ' ORDER BY topping_name)
            FROM pizza_toppings WHERE list_contains(exclusions, topping_id::VARCHAR)),
        (SELECT ' - Extra ' || string_agg(DISTINCT topping_name, ', ' ORDER BY topping_name)
            FROM pizza_toppings WHERE list_contains(extras, topping_id::VARCHAR))
    ) AS order_item
FROM merged JOIN pizza_names USING (pizza_id)
