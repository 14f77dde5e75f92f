WITH sales AS ${clean_weekly_sales}
SELECT week_number::INT AS week_number,
    (SELECT count(*) FROM sales WHERE week_date IS NULL) AS undated_rows
FROM range(1, 53) AS weeks (week_number) ANTI JOIN sales USING (week_number)
