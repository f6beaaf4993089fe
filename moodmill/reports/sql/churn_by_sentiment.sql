WITH journeys AS (
    SELECT customer_id, list(sentiment_label ORDER BY event_time, store_id) AS moods
    FROM customer_reviews GROUP BY customer_id
), customers AS (
    SELECT churned, coalesce(moods[1], 'none') AS first_label,
           coalesce(moods[-1], 'none') AS last_label
    FROM (SELECT DISTINCT customer_id, churned FROM churn_labels WHERE churned IS NOT NULL)
    LEFT JOIN journeys USING (customer_id)
)
SELECT first_label, last_label, count(*) AS n_customers, count(*) FILTER (churned) AS n_churned,
       n_churned / n_customers AS churn_rate,
       churn_rate / (SELECT nullif(avg(churned::INT), 0) FROM customers) AS churn_lift
FROM customers GROUP BY first_label, last_label
