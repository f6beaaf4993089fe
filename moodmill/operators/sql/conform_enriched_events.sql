SELECT record_id, event_id, customer_id, text, coalesce(channel, 'app') AS channel,
       event_time AS timestamp_utc, metadata,
       sentiment_label, sentiment_score, churn_risk_score, churn_risk_label, model_version,
       concat_ws(',',
           if(event_id IS NULL, 'event_id', NULL),
           if(customer_id IS NULL, 'customer_id', NULL),
           if(text IS NULL, 'text', NULL),
           if(event_time IS NULL, 'timestamp_utc', NULL),
           if(sentiment_label IS NULL, 'sentiment_label', NULL),
           if(sentiment_score IS NULL, 'sentiment_score', NULL),
           if(churn_risk_score IS NULL, 'churn_risk_score', NULL),
           if(churn_risk_label IS NULL, 'churn_risk_label', NULL),
           if(model_version IS NULL, 'model_version', NULL)) AS missing
FROM enriched_messages
