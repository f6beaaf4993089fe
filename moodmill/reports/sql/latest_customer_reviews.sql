SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, store_id DESC)::INT
           AS recency_rank,
       store_id, event_time, text, sentiment_label, confidence
FROM customer_reviews QUALIFY recency_rank <= 5
