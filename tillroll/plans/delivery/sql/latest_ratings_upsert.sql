SELECT DISTINCT ON (order_id) *
FROM rating_feed
WHERE order_id IS NOT NULL AND rating BETWEEN 1 AND 5
ORDER BY order_id, rating_time DESC NULLS LAST, rating DESC, comment DESC NULLS LAST
