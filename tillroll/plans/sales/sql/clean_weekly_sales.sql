WITH dated AS (
    SELECT * EXCLUDE (week_date), string_split(week_date, '/') AS part,
        CASE WHEN regexp_full_match(week_date, '\d\d?/\d\d?/\d\d') THEN
            try(make_date(1970 + (part[3]::INT + 30) % 100, part[2]::INT, part[1]::INT))
        END AS day
    FROM weekly_sales
)
SELECT day AS week_date, week(day)::INT AS week_number,
    month(day)::INT AS month_number, year(day)::INT AS calendar_year,
    region, platform, if(segment = 'null', 'unknown', segment) AS segment,
    coalesce(
        MAP {'1': 'Young Adults', '2': 'Middle Aged', '3': 'Retirees', '4': 'Retirees'}
            [segment[-1]],
        'unknown'
    ) AS age_band,
    coalesce(MAP {'C': 'Couples', 'F': 'Families'}[segment[1]], 'unknown') AS demographic,
    customer_type, transactions, sales,
    exact_ratio(sales, transactions)::DECIMAL(21, 2) AS avg_transaction
FROM dated
