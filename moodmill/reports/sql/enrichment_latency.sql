WITH delays AS (
    SELECT stored_at::DATE AS stored_day, epoch_us(stored_at) - epoch_us(event_time) AS delay,
           100 * count(*) OVER (PARTITION BY stored_day ORDER BY delay)
               // count(*) OVER (PARTITION BY stored_day) AS reached
    FROM store WHERE event_time IS NOT NULL
)
SELECT stored_day, count(*) AS n_rows,
       count(*) FILTER (delay < 0) AS n_ahead,
       count(*) FILTER (delay > 3600000000) AS n_over_hour,
       min(delay) FILTER (reached >= 50) AS p50_micros,
       min(delay) FILTER (reached >= 95) AS p95_micros,
       min(delay) FILTER (reached >= 99) AS p99_micros,
       max(delay) AS max_micros
FROM delays GROUP BY stored_day
