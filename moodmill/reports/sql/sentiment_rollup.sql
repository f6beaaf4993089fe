SELECT CASE WHEN grouping(review_day) = 0 AND grouping(via) = 0 THEN 'day_channel'
            WHEN grouping(review_day) = 0 THEN 'day'
            WHEN grouping(via) = 0 THEN 'channel' ELSE 'total' END AS grain,
       review_day, via AS channel, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (NOT failed AND sentiment_label = 'negative') AS n_negative,
       count(*) FILTER (NOT failed AND sentiment_label = 'neutral') AS n_neutral,
       count(*) FILTER (NOT failed AND sentiment_label = 'positive') AS n_positive,
       avg(sentiment_score) FILTER (NOT failed) AS mean_score,
       count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, coalesce(event_time, stored_at)::DATE AS review_day, coalesce(channel, 'app') AS via
      FROM store)
GROUP BY CUBE (review_day, via) HAVING count(*) > 0
