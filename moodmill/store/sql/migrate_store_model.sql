SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY old_version, old_label) AS share_of_old
FROM (SELECT was.model_version AS old_version, was.sentiment_label AS old_label,
             becomes.sentiment_label AS new_label, count(*) AS n_rows,
             avg(was.confidence) AS mean_old_confidence,
             avg(becomes.confidence) AS mean_new_confidence
      FROM stored_reviews AS was
      JOIN predictions AS becomes ON origin = 'store' AND id = store_id AND is_candidate
      GROUP BY ALL)
