SELECT seq_id, sum(value)::BIGINT AS total,
    coalesce(sum(value) FILTER (value % 2 <> 0), 0)::BIGINT AS odd_total,
    coalesce(sum(value) FILTER (value IN (2, 3, 5, 7)), 0)::BIGINT AS prime_total,
    min(value) AS min_value, max(value) AS max_value
FROM seq_values
GROUP BY ALL
