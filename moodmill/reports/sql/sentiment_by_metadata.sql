SELECT *, (n_negative / n_rows) / nullif(sum(n_negative) OVER peers / sum(n_rows) OVER peers, 0)
              AS negative_lift
FROM (SELECT meta_key, meta_value, count(*) AS n_rows,
             count(*) FILTER (sentiment_label = 'negative') AS n_negative,
             avg(sentiment_score) AS mean_score
      FROM (SELECT *, unnest(map_keys(metadata)) AS meta_key,
                   unnest(map_values(metadata)) AS meta_value
            FROM store WHERE NOT failed)
      WHERE meta_value IS NOT NULL GROUP BY ALL)
WINDOW peers AS (PARTITION BY meta_key)
