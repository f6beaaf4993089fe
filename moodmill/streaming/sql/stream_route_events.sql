SELECT record_id,
       CASE WHEN event_id IS NULL OR customer_id IS NULL OR text IS NULL OR event_time IS NULL
                THEN 'invalid'
            WHEN arrived_at > event_time + INTERVAL 1 HOUR THEN 'late'
            ELSE 'on_time' END AS route,
       event_id,
       if(route = 'invalid', NULL, sentiment_label) AS sentiment_label,
       if(route = 'invalid', NULL, confidence) AS confidence
FROM enriched_events
