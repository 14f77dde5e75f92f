SELECT seq_id, row_number() OVER (PARTITION BY seq_id ORDER BY value) - 1 AS pos, value
FROM seq_values
