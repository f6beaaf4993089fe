SELECT event_id, n_raw, n_store, n_topic,
       CASE WHEN n_raw = 0 THEN 'no_source'
            WHEN n_store + n_topic = 0 THEN 'missing_both'
            WHEN n_store = 0 THEN 'missing_store'
            WHEN n_topic = 0 THEN 'missing_topic'
            WHEN n_store > n_raw OR n_topic > n_raw THEN 'duplicated'
            ELSE 'delivered' END AS status
FROM (SELECT event_id,
             count(*) FILTER (topic = 'raw') AS n_raw,
             count(*) FILTER (topic = 'enriched') AS n_topic,
             (SELECT count(*) FROM stored_reviews WHERE event_id = seen.event_id) AS n_store
      FROM messages AS seen WHERE event_id IS NOT NULL GROUP BY event_id)
