SELECT topping_name, count(*) AS extra_count
FROM (SELECT unnest(extras) AS entry FROM ${clean_order_lines})
JOIN ${listed_toppings} USING (entry)
GROUP BY ALL
ORDER BY extra_count DESC, topping_name NULLS LAST
LIMIT 1
