WITH pizzas AS (
    SELECT * FROM ${line_dispatch_pairs} LEFT JOIN pizza_recipes USING (pizza_id) WHERE picked_up
), movements AS (
    SELECT unnest(list_concat(string_split(toppings, ', '), extras)) AS entry, 1 AS amount
    FROM pizzas
    UNION ALL
    SELECT unnest(exclusions), -1 FROM pizzas
), balances AS (
    SELECT entry, sum(amount) AS balance FROM movements GROUP BY ALL
)
SELECT topping_name, sum(balance)::BIGINT AS topping_count
FROM balances JOIN ${listed_toppings} USING (entry)
WHERE balance > 0
GROUP BY ALL
