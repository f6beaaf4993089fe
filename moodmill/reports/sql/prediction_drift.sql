WITH scored AS (
    SELECT date_trunc('week', stored_at)::DATE AS week_start, sentiment_label, confidence,
           CASE WHEN confidence < 0.6 THEN 0 WHEN confidence < 0.9 THEN 1 ELSE 2 END AS own_band
    FROM store WHERE NOT failed
), cells AS (
    SELECT week_start, label, band, count(*) AS n_rows, avg(confidence) AS mean_confidence,
           (count(*) FILTER (sentiment_label = label AND own_band = band) + 1) / (count(*) + 9)
               AS share
    FROM scored, unnest(['negative', 'neutral', 'positive']) AS l(label), range(3) AS b(band)
    GROUP BY ALL
)
SELECT a.week_start, max(a.n_rows) AS n_rows, max(a.mean_confidence) AS mean_confidence,
       sum((a.share - b.share) * ln(a.share / b.share)) AS stability_index
FROM cells AS a
LEFT JOIN cells AS b ON b.week_start = a.week_start - 7 AND b.label = a.label AND b.band = a.band
GROUP BY 1
