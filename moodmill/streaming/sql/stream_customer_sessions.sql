WITH gaps AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES, true)
                  AS opens
    FROM enriched_events WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY event_time, record_id)
)
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS n_events, count(*) FILTER (sentiment_label = 'negative') AS n_negative,
       first(sentiment_label ORDER BY event_time, record_id) AS first_label,
       last(sentiment_label ORDER BY event_time, record_id) AS last_label
FROM (SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY event_time, record_id)
                    AS session_no
      FROM gaps)
GROUP BY customer_id, session_no
