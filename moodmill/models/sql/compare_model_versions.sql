SELECT channel, n_records, n_agree, n_flipped, mean_abs_shift,
       (n_agree * n_records - chance) / nullif(n_records * n_records - chance, 0) AS kappa
FROM (
    SELECT channel, count(*) AS n_records,
           count(*) FILTER (was = becomes) AS n_agree,
           count(*) FILTER (was * becomes = -1) AS n_flipped,
           avg(shift) AS mean_abs_shift,
           count_if(was = -1) * count_if(becomes = -1) + count_if(was = 0) * count_if(becomes = 0)
               + count_if(was = 1) * count_if(becomes = 1) AS chance
    FROM (SELECT coalesce(a.channel, 'app') AS channel, abs(a.p_pos - b.p_pos) AS shift,
                 a.sentiment_score AS was, b.sentiment_score AS becomes
          FROM predicted_events AS a JOIN predicted_events AS b USING (record_id)
          WHERE a.is_served AND b.is_candidate)
    GROUP BY channel
)
