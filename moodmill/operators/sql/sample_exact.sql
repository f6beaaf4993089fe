SELECT line_id, row_number() OVER (ORDER BY md5('42:' || line_id), line_id)::INT AS sample_rank,
       text, label
FROM labelled_lines QUALIFY sample_rank <= 1000
