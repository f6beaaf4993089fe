SELECT complaint.store_id, complaint.customer_id, complaint.event_time AS complained_at,
       first(praise.store_id ORDER BY praise.event_time, praise.store_id) AS recovery_store_id,
       epoch_us(min(praise.event_time)) - epoch_us(complaint.event_time) AS wait_micros
FROM customer_reviews AS complaint
LEFT JOIN (FROM customer_reviews WHERE sentiment_label = 'positive') AS praise
       ON praise.customer_id = complaint.customer_id AND praise.event_time > complaint.event_time
WHERE complaint.sentiment_label = 'negative'
GROUP BY 1, 2, 3
