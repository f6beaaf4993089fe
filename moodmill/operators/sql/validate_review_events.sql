SELECT record_id, event_id, customer_id, coalesce(channel, 'app') AS channel, event_time,
       concat_ws(',',
           if(event_id IS NULL, 'missing_event_id', NULL),
           if(customer_id IS NULL, 'missing_customer_id', NULL),
           if(text IS NULL, 'missing_text', NULL),
           CASE WHEN timestamp_utc IS NULL THEN 'missing_timestamp_utc'
                WHEN event_time IS NULL THEN 'invalid_timestamp_utc' END) AS errors,
       errors = '' AS is_valid
FROM raw_events
