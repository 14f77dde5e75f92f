-- One row per named pizza and entry of its recipe that is a topping.
SELECT *
FROM (SELECT pizza_id, unnest(string_split(toppings, ', ')) AS entry FROM pizza_recipes)
JOIN pizza_names USING (pizza_id)
JOIN ${listed_toppings} USING (entry)
