SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(confidence, 9) DESC, line_id)::INT
           AS mistake_rank,
       line_id, text, confidence
FROM predicted_lines WHERE is_served AND sentiment_label NOT IN (label, 'neutral')
QUALIFY mistake_rank <= 100
