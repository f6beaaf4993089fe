SELECT date_trunc('hour', event_time) AS hour_start, coalesce(channel, 'app') AS channel,
       count(*) AS n_events,
       count(*) FILTER (sentiment_label = 'negative') AS n_negative,
       count(*) FILTER (sentiment_label = 'neutral') AS n_neutral,
       count(*) FILTER (sentiment_label = 'positive') AS n_positive,
       avg(confidence) AS mean_confidence
FROM enriched_events WHERE event_time IS NOT NULL GROUP BY 1, 2
