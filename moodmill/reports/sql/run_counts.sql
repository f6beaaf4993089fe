SELECT *, n_rows - n_ok AS n_bad
FROM (SELECT 'corpus' AS stage, count(*) AS n_rows, count(label) AS n_ok FROM parsed_lines
      UNION ALL SELECT 'producer', count(*), count(*) FILTER (has_text) FROM csv_records
      UNION ALL SELECT 'raw_topic', count(*), count(*) FILTER (NOT malformed) FROM raw_events
      UNION ALL SELECT 'store', count(*), count(*) FILTER (NOT failed) FROM store
      UNION ALL SELECT 'enriched_topic', count(*), count(*) FILTER (model_version <> 'error')
                FROM enriched_messages)
