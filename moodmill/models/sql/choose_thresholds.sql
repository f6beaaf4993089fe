WITH lines AS MATERIALIZED (
    SELECT model_version, corpus_file, label, p_pos FROM predicted_lines
), candidates AS MATERIALIZED (
    SELECT 'positive' AS side, k / 1000 AS threshold, -k AS looseness FROM range(500, 1000) AS t(k)
    UNION ALL
    SELECT 'negative', k / 1000, k FROM range(1, 501) AS t(k)
), chosen AS (
    SELECT model_version, side, threshold,
           count(*) FILTER (corpus_file = 'train') AS n_train,
           avg((label = side)::INT) FILTER (corpus_file = 'train') AS train_precision,
           count(*) FILTER (corpus_file = 'test') AS n_test,
           avg((label = side)::INT) FILTER (corpus_file = 'test') AS test_precision
    FROM lines
    JOIN candidates ON if(side = 'positive', p_pos >= threshold, p_pos <= threshold)
    GROUP BY model_version, side, threshold, looseness
    HAVING n_train > 0
       AND 100 * count(*) FILTER (corpus_file = 'train' AND label = side) >= 95 * n_train
    QUALIFY row_number() OVER (PARTITION BY model_version, side ORDER BY looseness DESC) = 1
)
FROM (SELECT model_version, unnest(['positive', 'negative']) AS side FROM bundles)
LEFT JOIN chosen USING (model_version, side)
