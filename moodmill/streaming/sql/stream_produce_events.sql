SELECT file_id, count(has_text) AS n_records, count(*) FILTER (has_text) AS n_published,
       count(*) FILTER (has_text AND customer_id IS NULL) AS n_customer_filled,
       count(*) FILTER (has_text AND channel IS NULL) AS n_channel_filled
FROM review_files LEFT JOIN csv_records USING (file_id) GROUP BY file_id
