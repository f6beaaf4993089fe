SELECT event_id, text, sentiment_label, sentiment_score
FROM enriched_events QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id, text) = 1
