SELECT seq_id, if(edited AND pos > idx, pos - 1, pos) AS pos, value
FROM (
    SELECT *, bool_or(pos = idx) OVER (PARTITION BY seq_id) AS edited
    FROM seq_values LEFT JOIN seq_edits USING (seq_id)
)
WHERE pos IS DISTINCT FROM idx
