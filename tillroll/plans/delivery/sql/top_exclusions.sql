SELECT topping_name, count(*) AS exclusion_count
FROM (SELECT unnest(exclusions) AS entry FROM ${clean_order_lines})
JOIN ${listed_toppings} USING (entry)
GROUP BY ALL
ORDER BY exclusion_count DESC, topping_name NULLS LAST
LIMIT 1
