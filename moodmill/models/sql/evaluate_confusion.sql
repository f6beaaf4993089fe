SELECT model_version, corpus_file, label, called AS sentiment_label,
       count(*) FILTER (lines.sentiment_label = called) AS n_lines,
       n_lines / count(*) AS share_of_label,
       avg(confidence) FILTER (lines.sentiment_label = called) AS mean_confidence
FROM predicted_lines AS lines, unnest(['negative', 'neutral', 'positive']) AS calls(called)
GROUP BY model_version, corpus_file, label, called
