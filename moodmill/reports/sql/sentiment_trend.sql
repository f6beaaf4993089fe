SELECT DISTINCT via AS channel, event_day,
       count(*) OVER today AS n_rows, avg(sentiment_score) OVER today AS mean_score,
       count(*) OVER this_week AS n_rows_7d, avg(sentiment_score) OVER this_week AS mean_score_7d,
       avg(sentiment_score) OVER last_week AS mean_score_prior_7d
FROM (SELECT *, coalesce(channel, 'app') AS via, event_time::DATE AS event_day,
             event_day - DATE '1970-01-01' AS day_no
      FROM store WHERE NOT failed AND event_time IS NOT NULL)
WINDOW today AS (PARTITION BY via, day_no),
       this_week AS (PARTITION BY via ORDER BY day_no RANGE 6 PRECEDING),
       last_week AS (PARTITION BY via ORDER BY day_no RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)
