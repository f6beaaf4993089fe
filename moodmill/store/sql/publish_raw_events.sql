SELECT event_id, customer_id, text, channel, timestamp_utc, metadata FROM stored_reviews
