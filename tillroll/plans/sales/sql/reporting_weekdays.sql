SELECT rpad(dayname(week_date), 9, ' ') AS day_of_week
FROM ${clean_weekly_sales}
GROUP BY day_of_week
