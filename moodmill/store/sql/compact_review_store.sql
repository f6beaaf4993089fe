SELECT store_id, event_id, event_time::DATE AS event_day, sentiment_label, model_version,
       if(event_id IS NULL, 1, count(*) OVER (PARTITION BY event_id)) AS n_copies
FROM store
QUALIFY event_id IS NULL
     OR row_number() OVER (PARTITION BY event_id ORDER BY failed, stored_at DESC, store_id DESC) = 1
