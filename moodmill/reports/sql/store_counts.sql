SELECT stored_at::DATE AS stored_day, count(*) AS n_rows, count(*) FILTER (failed) AS n_errors
FROM store GROUP BY ALL
