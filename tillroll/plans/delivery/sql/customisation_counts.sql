SELECT customer_id,
    count(*) FILTER (len(exclusions || extras) > 0) AS pizzas_with_changes,
    count(*) FILTER (len(exclusions || extras) = 0) AS pizzas_without_changes
FROM ${line_dispatch_pairs}
WHERE ok_strict
GROUP BY ALL
