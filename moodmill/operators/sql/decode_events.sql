SELECT record_id, event_id, customer_id, text, channel, timestamp_utc, metadata, malformed
FROM enriched_messages
