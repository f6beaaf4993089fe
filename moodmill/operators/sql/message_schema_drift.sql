SELECT field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number'
                 WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
                 ELSE lower(kind) END AS json_type,
       count(*) AS n_messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       field_name IN ('event_id', 'customer_id', 'text', 'channel', 'timestamp_utc', 'metadata')
           AS declared
FROM (SELECT arrived_at, unnest(json_keys(body)) AS field_name,
             unnest(json_type(body, '$.*')) AS kind
      FROM raw_events)
GROUP BY ALL
