SELECT *, if(rating NOT BETWEEN 1 AND 5, 'quarantine', 'ratings') AS destination FROM rating_feed
