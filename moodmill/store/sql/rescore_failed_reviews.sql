SELECT store_id, event_id, sentiment_label, sentiment_score, confidence, model_version,
       false AS rescored
FROM store WHERE NOT failed
UNION ALL
SELECT store_id, event_id, sentiment_label, sentiment_score, confidence, model_version, true
FROM (SELECT store_id, event_id FROM store WHERE failed)
JOIN predictions ON origin = 'store' AND id = store_id AND is_served
