WITH lines AS MATERIALIZED (
    SELECT label, p_pos FROM predicted_lines WHERE is_served AND corpus_file = 'train'
), precise_above AS (
    SELECT k FROM lines JOIN range(500, 1000) AS t(k) ON p_pos >= k / 1000
    GROUP BY k HAVING 100 * count(*) FILTER (label = 'positive') >= 95 * count(*)
), precise_below AS (
    SELECT k FROM lines JOIN range(1, 501) AS t(k) ON p_pos <= k / 1000
    GROUP BY k HAVING 100 * count(*) FILTER (label = 'negative') >= 95 * count(*)
), released AS (
    SELECT coalesce((SELECT min(k) FROM precise_above) / 1000, pos_threshold) AS pos,
           coalesce((SELECT max(k) FROM precise_below) / 1000, neg_threshold) AS neg
    FROM bundles WHERE model_version = 'hashing_sgd_3class_v1'
)
SELECT record_id, pos AS pos_threshold, neg AS neg_threshold, sentiment_label AS old_label,
       ['negative', 'neutral', 'positive'][score + 2] AS sentiment_label, score AS sentiment_score,
       confidence, model_version || '_p95' AS model_version
FROM (SELECT *, CASE WHEN p_pos >= pos THEN 1 WHEN p_pos <= neg THEN -1 ELSE 0 END AS score
      FROM enriched_events, released)
