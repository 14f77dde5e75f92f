SELECT ${items_ordered} AS total_pizzas_ordered,
    ${distinct_orders} AS unique_customer_orders,
    ${largest_order} AS max_pizzas_in_order,
    ${fully_customised_count} AS pizzas_with_both_changes,
    ${duration_spread} AS delivery_time_difference,
    ${base_revenue} AS total_revenue
