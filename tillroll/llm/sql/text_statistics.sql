WITH windows AS (
    SELECT *, if(count(*) OVER ahead = 8, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM ${document_words}
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeats AS (
    SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS covered
    FROM repeats
), lined AS (
    SELECT doc_id, len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM (
        SELECT doc_id, [
            line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
        FROM documents
    )
)
SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
    coalesce(sum(len(regexp_extract_all(word, '[#*$$%&|<>]'))), 0)::BIGINT AS n_symbols,
    n_dup_lines, count(word) FILTER (covered) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, n_dup_lines
