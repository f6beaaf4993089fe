WITH requests AS (
    SELECT DISTINCT request_id, if(json_valid(body), body, NULL)::JSON AS body FROM predict_requests
), valid AS (
    SELECT request_id, body ->> 'text' AS text, bundles.*
    FROM requests, bundles
    WHERE model_version = 'hashing_sgd_3class_v1'
      AND json_type(body, 'text') = 'VARCHAR'
      AND coalesce(json_type(body, 'event_id'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(body, 'customer_id'), 'NULL') IN ('VARCHAR', 'NULL')
), counts AS (
    SELECT request_id, model_version,
           ('0x' || left(md5(token), 8))::BIGINT % num_features AS bucket_no, count(*) AS n
    FROM valid, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS words(token)
    GROUP BY ALL
), products AS (
    SELECT request_id, sum(n * weight) / sqrt(sum(n * n)) AS product
    FROM counts LEFT JOIN model_weights USING (model_version, bucket_no) GROUP BY request_id
), answers AS (
    SELECT request_id, model_version, 1 / (1 + exp(-intercept - coalesce(product, 0))) AS p_pos,
           CASE WHEN p_pos >= pos_threshold THEN 1
                WHEN p_pos <= neg_threshold THEN -1 ELSE 0 END AS sentiment_score
    FROM valid LEFT JOIN products USING (request_id)
)
SELECT request_id, if(p_pos IS NULL, 422, 200) AS status,
       ['negative', 'neutral', 'positive'][sentiment_score + 2] AS sentiment_label,
       sentiment_score, greatest(p_pos, 1 - p_pos) AS confidence, model_version
FROM requests LEFT JOIN answers USING (request_id)
