SELECT order_id, customer_id, pizza_id,
    if(coalesce(exclusions, '') IN ('', 'null'), [], string_split(exclusions, ', ')) AS exclusions,
    if(coalesce(extras, '') IN ('', 'null'), [], string_split(extras, ', ')) AS extras,
    order_time
FROM customer_orders
