SELECT * FROM ${latest_ratings_upsert}
