SELECT date_trunc('hour', arrived_at) - to_hours(back) AS window_start,
       coalesce(channel, 'app') AS channel, count(*) AS n_events,
       count(*) FILTER (sentiment_label = 'negative') AS n_negative,
       n_negative / n_events AS negative_share,
       n_events >= 20 AND 5 * n_negative >= 2 * n_events AS is_alert
FROM enriched_events, range(6) AS hours(back) WHERE text IS NOT NULL GROUP BY 1, 2
