WITH batches AS (
    SELECT order_id, pickup_time, order_time, wait_micros, count(pizza_id) AS pizza_count
    FROM ${line_dispatch_pairs}
    WHERE picked_up
    GROUP BY ALL
)
SELECT pizza_count, avg(wait_micros) / 60e6 AS avg_prep_time_minutes FROM batches GROUP BY ALL
