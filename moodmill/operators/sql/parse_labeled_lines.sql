SELECT line_id,
       CASE WHEN label IS NOT NULL THEN 'accepted'
            WHEN line = '' THEN 'blank' ELSE 'unlabelled' END AS status,
       label, text
FROM parsed_lines
