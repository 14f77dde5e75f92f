SELECT lpad(((dayofyear(registration_date) + 6) // 7)::VARCHAR, 2, '0') AS week_start,
    count(*) AS total_runners
FROM runners
GROUP BY ALL
