SELECT * FROM rating_feed
QUALIFY count(*) FILTER (rating NOT BETWEEN 1 AND 5) OVER (PARTITION BY rating_time::DATE) = 0
