SELECT max(place) AS max_pizzas_in_order
FROM (SELECT row_number() OVER (PARTITION BY order_id) AS place FROM customer_orders)
