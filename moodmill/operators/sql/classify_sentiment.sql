SELECT row_id, p_pos,
       CASE WHEN p_pos >= 0.65 THEN 'positive'
            WHEN p_pos <= 0.35 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
       (p_pos >= 0.65)::INT - (p_pos <= 0.35)::INT AS sentiment_score
FROM predicted_rows WHERE is_candidate
