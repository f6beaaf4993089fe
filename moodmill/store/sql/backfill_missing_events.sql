SELECT event_id, record_id, customer_id, sentiment_label, sentiment_score, confidence, model_version
FROM enriched_events ANTI JOIN stored_reviews USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, record_id) = 1
