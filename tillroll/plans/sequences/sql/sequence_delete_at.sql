SELECT seq_id, if(edited AND pos > 3, pos - 1, pos) AS pos, value
FROM (SELECT *, bool_or(pos = 3) OVER (PARTITION BY seq_id) AS edited FROM seq_values)
WHERE pos <> 3
