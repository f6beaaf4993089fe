WITH daily AS (
    SELECT event_time::DATE AS event_day, token, count(DISTINCT id) AS n_today
    FROM tokens JOIN store ON origin = 'store' AND id = store_id
    WHERE sentiment_label = 'negative' AND event_time IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT a.*, coalesce(sum(b.n_today), 0)::BIGINT AS n_before,
           7 * a.n_today / (n_before + 7) AS rise
    FROM daily AS a
    LEFT JOIN daily AS b ON b.token = a.token AND a.event_day - b.event_day BETWEEN 1 AND 7
    WHERE a.n_today >= 3 GROUP BY 1, 2, 3
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY rise DESC, n_today DESC, token)::INT
           AS term_rank,
       token, n_today, n_before, rise
FROM compared QUALIFY term_rank <= 10
