SELECT spend.customer_id, total_revenue, visit_days, total_points
FROM ${customer_spend} AS spend
JOIN ${visit_days} AS days ON days.customer_id IS NOT DISTINCT FROM spend.customer_id
JOIN ${loyalty_points} AS points ON points.customer_id IS NOT DISTINCT FROM spend.customer_id
