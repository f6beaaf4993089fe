SELECT *, sum(n_lines * abs(mean_p_pos - positive_share)) OVER bundle / sum(n_lines) OVER bundle
              AS calibration_error
FROM (SELECT model_version, least(floor(p_pos * 10), 9)::INT AS bin_no, count(*) AS n_lines,
             avg(p_pos) AS mean_p_pos, avg((label = 'positive')::INT) AS positive_share
      FROM predicted_lines GROUP BY ALL)
WINDOW bundle AS (PARTITION BY model_version)
