SELECT record_id, event_id, sentiment_label, sentiment_score, confidence, model_version
FROM enriched_or_fallback
