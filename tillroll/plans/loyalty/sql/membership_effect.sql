WITH periods AS (
    SELECT customer_id, order_date, price,
        order_date - join_date BETWEEN -28 AND -1 AS is_before,
        order_date - join_date BETWEEN 0 AND 27 AS is_after
    FROM loyalty_members LEFT JOIN purchases USING (customer_id) LEFT JOIN menu USING (product_id)
    WHERE join_date IS NOT NULL
), members AS (
    SELECT customer_id,
        count(DISTINCT order_date) FILTER (is_before) AS visits_before,
        count(DISTINCT order_date) FILTER (is_after) AS visits_after,
        coalesce(sum(price) FILTER (is_before), 0)::BIGINT AS spend_before,
        coalesce(sum(price) FILTER (is_after), 0)::BIGINT AS spend_after
    FROM periods
    GROUP BY ALL
)
SELECT *,
    exact_ratio(100 * (spend_after - spend_before), spend_before)::DECIMAL(21, 2)
        AS spend_change_percentage
FROM members
