WITH used AS (
    SELECT unnest(portions) AS entry
    FROM ${portioned_lines} JOIN ${clean_deliveries} USING (order_id)
    WHERE picked_up
)
SELECT topping_name, count(*) AS topping_count
FROM used JOIN ${listed_toppings} USING (entry)
GROUP BY ALL
