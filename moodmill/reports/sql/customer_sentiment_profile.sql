SELECT customer_id, count(*) AS n_reviews,
       count(*) FILTER (sentiment_label = 'negative') AS n_negative,
       count(*) FILTER (sentiment_label = 'positive') AS n_positive,
       avg(sentiment_score) AS mean_score, min(event_time) AS first_at, max(event_time) AS last_at,
       last(sentiment_label ORDER BY event_time, store_id) AS last_label,
       first(via ORDER BY uses DESC, via) AS main_channel
FROM (SELECT *, coalesce(channel, 'app') AS via,
             count(*) OVER (PARTITION BY customer_id, via) AS uses
      FROM customer_reviews)
GROUP BY customer_id
