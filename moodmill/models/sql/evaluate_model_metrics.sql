-- The area under the curve by the rank-sum formula, with mean ranks for ties.
WITH ranked AS (
    SELECT *, (label = 'positive')::INT AS y,
           (rank() OVER by_level + count(*) OVER by_level) / 2 AS mean_rank
    FROM predicted_lines
    WINDOW by_level AS (PARTITION BY model_version, corpus_file ORDER BY round(p_pos, 9))
)
SELECT model_version, corpus_file, count(*) AS n_lines,
       avg(((p_pos >= 0.5)::INT = y)::INT) AS accuracy,
       avg((p_pos - y) ** 2) AS brier,
       avg(-ln(greatest(if(y = 1, p_pos, p_neg), 1e-15))) AS log_loss,
       (sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM ranked GROUP BY ALL
