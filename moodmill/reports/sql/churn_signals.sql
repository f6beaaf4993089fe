SELECT review.store_id, review.customer_id, review.event_time,
       count(past.store_id) AS n_before,
       count(*) FILTER (past.event_time >= since) AS n_30d,
       count(*) FILTER (past.event_time >= since AND past.sentiment_label = 'negative')
           AS n_negative_30d,
       avg(past.sentiment_score) FILTER (past.event_time >= since) AS mean_score_30d,
       epoch_us(review.event_time) - epoch_us(max(past.event_time)) AS gap_micros
FROM (SELECT *, event_time - INTERVAL 720 HOURS AS since FROM customer_reviews) AS review
LEFT JOIN customer_reviews AS past
       ON past.customer_id = review.customer_id AND past.event_time < review.event_time
GROUP BY 1, 2, 3
