WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time, store_id) AS place,
           count(*) OVER (PARTITION BY customer_id) AS last_place
    FROM customer_reviews
), complaints AS (
    SELECT *, place - row_number() OVER (PARTITION BY customer_id ORDER BY place) AS run
    FROM numbered WHERE sentiment_label = 'negative'
)
SELECT arg_min(store_id, place) AS first_store_id, customer_id, count(*) AS n_reviews,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       bool_or(place = last_place) AS is_open
FROM complaints GROUP BY customer_id, run HAVING n_reviews >= 3
