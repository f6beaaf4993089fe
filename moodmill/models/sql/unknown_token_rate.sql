WITH occurrences AS (
    SELECT id AS record_id, token, token IN (SELECT token FROM tokens JOIN labelled_lines
                                             ON origin = 'corpus' AND id = line_id
                                             WHERE corpus_file = 'train') AS known
    FROM tokens WHERE origin = 'raw'
)
SELECT arrived_at::DATE AS arrival_day,
       count(DISTINCT record_id) AS n_records,
       count(token) AS n_tokens,
       count(token) FILTER (NOT known) AS n_unknown,
       count(DISTINCT token) FILTER (NOT known) AS n_unknown_distinct,
       n_records - count(DISTINCT record_id) FILTER (known) AS n_blind,
       n_unknown / nullif(n_tokens, 0) AS unknown_rate
FROM raw_events LEFT JOIN occurrences USING (record_id)
GROUP BY 1
