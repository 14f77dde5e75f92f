SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS pizzas_ordered,
    count(*) FILTER (len(exclusions || extras) > 0) AS pizzas_with_changes
FROM ${clean_order_lines}
WHERE order_time IS NOT NULL
GROUP BY ALL
