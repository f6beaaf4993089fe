SELECT * EXCLUDE (store_id, stored_at) FROM stored_reviews
