WITH departed AS (
    SELECT DISTINCT customer_id AS id FROM churn_labels WHERE churned
)
SELECT 'stored_reviews' AS dataset, store_id AS row_key, NULL::BIGINT AS topic_offset,
       event_id, customer_id, text
FROM stored_reviews ANTI JOIN departed ON customer_id = id
UNION ALL
SELECT 'reviews_' || topic, record_id, topic_offset, event_id, customer_id, text
FROM messages
ANTI JOIN departed ON customer_id = id
ANTI JOIN (
    SELECT topic, record_id
    FROM (SELECT topic, record_id, regexp_replace(hex(value), '..', '\0 ', 'g') AS bytes
          FROM (SELECT 'raw' AS topic, * FROM reviews_raw
                UNION ALL SELECT 'enriched', * FROM reviews_enriched)
          SEMI JOIN (FROM messages WHERE malformed) USING (topic, record_id))
    JOIN (SELECT regexp_replace(hex('"' || id || '"'), '..', '\0 ', 'g') AS quoted FROM departed)
        ON contains(bytes, quoted)
) USING (topic, record_id)
