WITH due AS (
    SELECT record_id, sentiment_label, sentiment_score, confidence, model_version
    FROM predicted_events JOIN bundles USING (model_version)
    WHERE valid_from <= arrived_at
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY valid_from DESC, model_version DESC) = 1
)
SELECT record_id, event_id,
       coalesce(sentiment_label, 'neutral') AS sentiment_label,
       coalesce(sentiment_score, 0) AS sentiment_score,
       coalesce(confidence, 0) AS confidence,
       coalesce(model_version, 'error') AS model_version
FROM raw_events LEFT JOIN due USING (record_id)
