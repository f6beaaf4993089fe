FROM (SELECT row_id, trim(text, (FROM white_space)) AS text FROM review_rows) WHERE text <> ''
