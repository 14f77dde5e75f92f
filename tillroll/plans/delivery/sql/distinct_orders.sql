SELECT count(*) AS unique_customer_orders FROM (SELECT DISTINCT order_id FROM customer_orders)
