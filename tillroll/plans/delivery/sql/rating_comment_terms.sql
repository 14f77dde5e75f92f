WITH reviews AS (
    SELECT rating, regexp_extract_all(lower(comment), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT DISTINCT * FROM rating_feed WHERE rating BETWEEN 1 AND 5 AND comment <> 'null')
), mentions AS (
    SELECT rating,
        unnest(list_distinct(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
            AS term
    FROM reviews
)
SELECT term, count(*) AS reviews, count(*) FILTER (rating <= 2) AS low_reviews,
    exact_ratio(sum(rating), count(*))::DECIMAL(3, 2) AS avg_rating
FROM mentions
GROUP BY term
HAVING count(*) >= 5
