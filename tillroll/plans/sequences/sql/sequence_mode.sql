SELECT seq_id, value, count(*) AS occurrences
FROM seq_values
GROUP BY seq_id, value
QUALIFY row_number() OVER (PARTITION BY seq_id ORDER BY count(*) DESC, min(pos)) = 1
