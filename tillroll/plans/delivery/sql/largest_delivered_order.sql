SELECT max(place) AS max_pizzas_in_order
FROM (SELECT order_id, row_number() OVER (PARTITION BY order_id) AS place FROM customer_orders)
WHERE order_id IN (SELECT order_id FROM ${clean_deliveries} WHERE picked_up)
