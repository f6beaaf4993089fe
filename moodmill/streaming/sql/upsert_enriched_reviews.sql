SELECT * EXCLUDE (precedence, id)
FROM (SELECT event_id, 'store' AS origin, stored_at AS updated_at, customer_id, text,
             sentiment_label, sentiment_score, confidence, model_version,
             0 AS precedence, store_id AS id
      FROM store
      UNION ALL
      SELECT event_id, 'stream', arrived_at, customer_id, text,
             sentiment_label, sentiment_score, confidence, model_version, 1, record_id
      FROM enriched_events)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY updated_at DESC, precedence DESC, id DESC) = 1
