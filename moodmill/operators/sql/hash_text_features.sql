SELECT *, n_tokens / sqrt(sum(n_tokens * n_tokens) OVER (PARTITION BY row_id)) AS feature_value
FROM (SELECT id AS row_id, (hash % 262144)::INT AS bucket_no, count(*) AS n_tokens
      FROM tokens WHERE origin = 'rows' GROUP BY ALL)
