SELECT rpad(dayname(order_time), 9, ' ') AS order_day, count(*) AS pizzas_ordered
FROM customer_orders
GROUP BY ALL
