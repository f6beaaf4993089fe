SELECT id AS row_id,
       row_number() OVER (PARTITION BY id ORDER BY abs(n * weight) DESC, token)::INT AS token_rank,
       token, n AS n_occurrences, n * weight / norm AS contribution
FROM (SELECT id, model_version, token, hash % num_features AS bucket_no, count(*) AS n
      FROM tokens, bundles
      WHERE origin = 'rows' AND model_version = 'hashing_sgd_3class_v1' GROUP BY ALL)
JOIN model_weights USING (model_version, bucket_no)
JOIN (FROM dot_products WHERE origin = 'rows') USING (id, model_version)
WHERE weight <> 0
QUALIFY token_rank <= 3
