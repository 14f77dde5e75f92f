SELECT runner_id,
    count(*) FILTER (ok_strict) AS successful_orders,
    count(*) FILTER (ok_lenient) AS successful_orders_lenient
FROM ${clean_deliveries}
GROUP BY ALL
HAVING bool_or(ok_lenient)
