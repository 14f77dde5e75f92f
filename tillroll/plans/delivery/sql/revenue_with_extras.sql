SELECT sum(list_price + extras)::BIGINT AS total_revenue
FROM ${priced_orders} JOIN ${clean_deliveries} USING (order_id)
WHERE picked_up
