SELECT members.customer_id AS member_id, bought.customer_id AS keyed_as,
    coalesce(sum(
        10 * price::BIGINT * if(product_name = 'sushi', 2, 1)
            * if(order_date BETWEEN join_date AND join_date + 6, 2, 1)
    ), 0)::BIGINT AS missed_points
FROM (FROM purchases ANTI JOIN loyalty_members USING (customer_id)) AS bought
JOIN loyalty_members AS members ON members.customer_id = upper(trim(bought.customer_id, ' '))
LEFT JOIN menu USING (product_id)
GROUP BY ALL
