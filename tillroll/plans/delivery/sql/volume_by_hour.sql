SELECT hour(order_time)::INT AS order_hour, count(*) AS pizzas_ordered
FROM customer_orders
GROUP BY ALL
