SELECT record_id, event_id, customer_id, text, channel, timestamp_utc, metadata,
       sentiment_label, sentiment_score, confidence, model_version
FROM enriched_events
