WITH counted AS (
    SELECT order_id, pizza_name, topping_name,
        CASE WHEN entry IN extras THEN 2 WHEN entry IN exclusions THEN 0 ELSE 1 END AS quantity
    FROM ${clean_order_lines} JOIN ${recipe_toppings} USING (pizza_id)
    WHERE topping_name IS NOT NULL
), labelled AS (
    SELECT *, if(quantity = 2, '2x', '') || topping_name AS label FROM counted
)
SELECT order_id,
    pizza_name || ': ' || string_agg(label, ', ' ORDER BY topping_name, label) FILTER (quantity > 0)
        AS ingredients_list
FROM labelled
GROUP BY order_id, pizza_name
