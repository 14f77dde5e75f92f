WITH reported AS (
    SELECT DISTINCT region, date_trunc('week', week_date)::DATE AS monday
    FROM ${clean_weekly_sales}
    WHERE week_date IS NOT NULL
), steps AS (
    SELECT region, monday AS sent,
        lead(monday) OVER (PARTITION BY region ORDER BY monday) AS resumed
    FROM reported
    WHERE region IS NOT NULL
)
SELECT region, min(monday) AS first_missing, max(monday) AS last_missing,
    count(*)::INT AS weeks_missing
FROM steps JOIN (SELECT DISTINCT monday FROM reported) ON monday > sent AND monday < resumed
GROUP BY region, sent
