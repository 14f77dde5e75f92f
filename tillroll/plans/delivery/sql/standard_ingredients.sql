SELECT pizza_name, list_aggregate(list_sort(list(topping_name)), 'string_agg', ', ')
    AS standard_ingredients
FROM ${recipe_toppings}
GROUP BY pizza_name
