WITH down AS (
    SELECT date_trunc('hour', stored_at) AS hour_start,
           hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run
    FROM store GROUP BY 1 HAVING avg(failed::INT) > 0.5
), outages AS (
    SELECT min(hour_start) AS outage_start, max(hour_start) + INTERVAL 1 HOUR AS outage_end
    FROM down GROUP BY run
)
SELECT outage_start, outage_end, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed,
       count(DISTINCT customer_id) FILTER (failed) AS n_customers
FROM outages JOIN store ON stored_at >= outage_start AND stored_at < outage_end
GROUP BY ALL
