SELECT customer_id, count(*) AS n_events, max(arrived_at) AS last_seen,
       last(sentiment_label ORDER BY arrived_at, record_id) AS last_label,
       sum(weight * (sentiment_label = 'negative')::INT) / sum(weight) AS negativity
FROM (SELECT *, epoch_us(max(arrived_at) OVER (PARTITION BY customer_id)) - epoch_us(arrived_at)
                    AS age,
             0.5 ** (age / 3.6e9 / 168) AS weight
      FROM enriched_events WHERE customer_id IS NOT NULL AND text IS NOT NULL)
GROUP BY customer_id
