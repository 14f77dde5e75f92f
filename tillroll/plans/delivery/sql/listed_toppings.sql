-- The toppings, each with the list entry that stands for it.
SELECT topping_id::VARCHAR AS entry, * FROM pizza_toppings
