-- The terms that all stated results share, written for DuckDB independently of the Spark code.
-- Times are plain UTC timestamps, so that no result depends on the connection's time zone.
-- DuckDB differs from the library in two corners: it lower-cases letter by letter, without the
-- rules for a final sigma or a dotted capital I, and it accepts a trailing comma in JSON.
WITH
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS characters
    FROM unnest([9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760]
                || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]) AS codes(code)
),
parsed_lines AS (
    SELECT line_id, corpus_file, line,
           CASE left(line, 10) WHEN '__label__1' THEN 'negative'
                               WHEN '__label__2' THEN 'positive' END AS label,
           if(label IS NULL, NULL, trim(substr(line, 11), (FROM white_space))) AS text
    FROM (SELECT *, trim(decode(value, 'ignore'), (FROM white_space)) AS line FROM corpus_lines)
),
labelled_lines AS (
    SELECT line_id, corpus_file, label, text FROM parsed_lines WHERE label IS NOT NULL
),
csv_rows AS (
    SELECT file_id, [
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)]
        FOR line IN regexp_extract_all(
            replace(ltrim(content, chr(65279)), chr(13) || chr(10), chr(10)),
            '(?:"[^"]*"|[^"\n])+')
    ] AS lines
    FROM review_files
),
csv_records AS (
    SELECT file_id,
           fields[list_position(header, 'text')] AS text,
           fields[list_position(header, 'customer_id')] AS customer_id,
           fields[list_position(header, 'channel')] AS channel,
           coalesce(trim(text, (FROM white_space)) <> '', false) AS has_text
    FROM (SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS fields FROM csv_rows)
),
messages AS NOT MATERIALIZED (
    SELECT topic, record_id, topic_shard, topic_offset,
           make_timestamp(epoch_us(appended_at)) AS arrived_at,
           CASE WHEN try(json_type(sent)) = 'OBJECT' THEN sent::JSON END AS body,
           body IS NULL AS malformed,
           body ->> 'event_id' AS event_id,
           body ->> 'customer_id' AS customer_id,
           body ->> 'text' AS text,
           body ->> 'channel' AS channel,
           body ->> 'timestamp_utc' AS timestamp_utc,
           CASE WHEN json_type(body, 'metadata') = 'OBJECT'
                THEN map(json_keys(body, 'metadata'), body ->> '$.metadata.*') END AS metadata
    FROM (SELECT 'raw' AS topic, *, try(decode(value)) AS sent FROM reviews_raw
          UNION ALL
          SELECT 'enriched', *, try(decode(value)) FROM reviews_enriched)
),
event_times AS (
    SELECT timestamp_utc,
           try_cast(part.clock AS TIMESTAMP)
               - to_minutes(coalesce(try_cast(part.sign || part.hours AS INT) * 60
                                     + try_cast(part.sign || part.minutes AS INT), 0)) AS event_time
    FROM (SELECT timestamp_utc, regexp_extract(
                     timestamp_utc,
                     '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                         || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
                     ['clock', 'sign', 'hours', 'minutes']) AS part
          FROM (SELECT timestamp_utc FROM messages UNION SELECT timestamp_utc FROM stored_reviews))
    WHERE timestamp_utc NOT LIKE '0000%'
),
raw_events AS (
    FROM messages LEFT JOIN event_times USING (timestamp_utc) WHERE topic = 'raw'
),
enriched_messages AS (
    SELECT *,
           body ->> 'sentiment_label' AS sentiment_label,
           body ->> 'churn_risk_label' AS churn_risk_label,
           body ->> 'model_version' AS model_version,
           [try_cast(regexp_replace(sent, '^"([+-]?[0-9.]+)"$', '\1') AS DOUBLE)
            FOR sent IN json_extract(body, ['sentiment_score', 'confidence', 'churn_risk_score'])]
               AS numbers,
           numbers[1] AS sentiment_score,
           numbers[2] AS confidence,
           numbers[3] AS churn_risk_score
    FROM messages LEFT JOIN event_times USING (timestamp_utc) WHERE topic = 'enriched'
),
enriched_or_fallback AS (
    SELECT * REPLACE (if(incomplete, 'neutral', sentiment_label) AS sentiment_label,
                      if(incomplete, 0, trunc(sentiment_score))::INT AS sentiment_score,
                      if(incomplete, 0, confidence) AS confidence,
                      if(incomplete, 'error', model_version) AS model_version)
    FROM (SELECT *, sentiment_label IS NULL OR sentiment_score IS NULL OR confidence IS NULL
                        OR model_version IS NULL AS incomplete
          FROM enriched_messages)
),
store AS (
    SELECT * REPLACE (make_timestamp(epoch_us(stored_at)) AS stored_at),
           model_version = 'error' AS failed
    FROM stored_reviews LEFT JOIN event_times USING (timestamp_utc)
),
customer_reviews AS (
    FROM store WHERE NOT failed AND customer_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY event_id IS NULL
        OR row_number() OVER (PARTITION BY event_id ORDER BY stored_at DESC, store_id DESC) = 1
),
bundles AS (
    SELECT model_version, classifier, num_features, intercept,
           coalesce(pos_threshold, 0.65) AS pos_threshold,
           coalesce(neg_threshold, 0.35) AS neg_threshold,
           make_timestamp(epoch_us(valid_from)) AS valid_from
    FROM model_bundles
),
texts AS NOT MATERIALIZED (
    SELECT 'corpus' AS origin, line_id AS id, text FROM labelled_lines
    UNION ALL SELECT 'rows', row_id, text FROM review_rows
    UNION ALL SELECT 'raw', record_id, text FROM messages WHERE topic = 'raw'
    UNION ALL SELECT 'store', store_id, text FROM stored_reviews
),
tokens AS NOT MATERIALIZED (
    SELECT *, ('0x' || left(md5(token), 8))::BIGINT AS hash
    FROM (SELECT origin, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS token
          FROM texts)
),
dot_products AS NOT MATERIALIZED (
    SELECT origin, id, model_version, sqrt(sum(n * n)) AS norm, sum(n * weight) / norm AS product
    FROM (SELECT origin, id, model_version, hash % num_features AS bucket_no, count(*) AS n
          FROM tokens, bundles GROUP BY ALL)
    LEFT JOIN model_weights USING (model_version, bucket_no)
    GROUP BY origin, id, model_version
),
predictions AS NOT MATERIALIZED (
    SELECT origin, id, model_version,
           intercept + coalesce(product, 0) AS margin,
           1 / (1 + exp(-margin)) AS p_pos,
           1 - p_pos AS p_neg,
           CASE WHEN p_pos >= pos_threshold THEN 1
                WHEN p_pos <= neg_threshold THEN -1 ELSE 0 END AS sentiment_score,
           ['negative', 'neutral', 'positive'][sentiment_score + 2] AS sentiment_label,
           greatest(p_pos, p_neg) AS confidence,
           model_version = 'hashing_sgd_3class_v1' AS is_served,
           model_version = 'hashing_sgd_3class_v2' AS is_candidate
    FROM (FROM texts, bundles) LEFT JOIN dot_products USING (origin, id, model_version)
),
predicted_lines AS (
    FROM labelled_lines JOIN (FROM predictions WHERE origin = 'corpus') ON id = line_id
),
predicted_rows AS (
    SELECT id AS row_id, * FROM predictions WHERE origin = 'rows'
),
predicted_events AS (
    FROM raw_events JOIN (FROM predictions WHERE origin = 'raw') ON id = record_id
),
enriched_events AS (
    FROM predicted_events WHERE is_served
)
