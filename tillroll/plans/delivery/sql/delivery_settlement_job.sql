WITH trips AS (
    SELECT order_id,
        sum(try_cast(regexp_replace(distance, '[^0-9.]', '', 'g') AS DECIMAL(12, 3))) AS km
    FROM (SELECT DISTINCT * FROM runner_orders WHERE pickup_time <> 'null')
    GROUP BY ALL
), tariff (pizza_name, price) AS (
    VALUES ('Meatlovers', 12.00), ('Vegetarian', 10.00), ('Orchard Blue', 13.50)
), charges AS (
    SELECT order_id, 1 AS pizza, price + len(extras) AS charge
    FROM ${clean_order_lines} LEFT JOIN pizza_names USING (pizza_id) LEFT JOIN tariff USING (pizza_name)
)
SELECT order_id, count(pizza) AS pizzas, count(pizza) - count(charge) AS unpriced_pizzas,
    coalesce(sum(charge), 0)::DECIMAL(18, 2) AS billed,
    (coalesce(any_value(km), 0) * 0.30)::DECIMAL(28, 5) AS runner_pay,
    (billed - runner_pay)::DECIMAL(28, 5) AS margin
FROM trips LEFT JOIN charges USING (order_id)
GROUP BY order_id
