WITH used AS (
    SELECT date_trunc('week', order_time)::DATE AS week_start, unnest(portions) AS entry
    FROM ${portioned_lines}
    WHERE order_time IS NOT NULL
        AND order_id IN (SELECT order_id FROM ${clean_deliveries} WHERE picked_up)
), weekly AS (
    SELECT week_start, topping_id, count(*) AS portions
    FROM used JOIN ${listed_toppings} USING (entry)
    GROUP BY ALL
)
SELECT weekly.*, sum(recent.portions)::BIGINT AS portions_last_4_weeks
FROM weekly JOIN weekly AS recent USING (topping_id)
WHERE weekly.week_start - recent.week_start IN (0, 7, 14, 21)
GROUP BY ALL
