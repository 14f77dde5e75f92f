-- Every order line with all the entries that go on it.
SELECT *,
    list_concat([e FOR e IN string_split(toppings, ', ') IF e NOT IN exclusions], extras)
        AS portions
FROM ${clean_order_lines} LEFT JOIN pizza_recipes USING (pizza_id)
