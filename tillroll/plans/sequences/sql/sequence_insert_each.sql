WITH marked AS (
    SELECT *, bool_or(pos = idx AND element IS NOT NULL) OVER (PARTITION BY seq_id) AS edited
    FROM seq_values LEFT JOIN seq_edits USING (seq_id)
)
SELECT seq_id, if(edited AND pos >= idx, pos + 1, pos) AS pos, value FROM marked
UNION ALL
SELECT seq_id, pos, element FROM marked WHERE edited AND pos = idx
