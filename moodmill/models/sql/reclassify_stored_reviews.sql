SELECT store_id, old_label, new_label AS sentiment_label,
       CASE new_label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS sentiment_score,
       confidence, new_label <> old_label AS changed
FROM (SELECT store_id, confidence, sentiment_label AS old_label,
             if(confidence >= 0.8 AND old_label IN ('negative', 'positive'), old_label, 'neutral')
                 AS new_label
      FROM stored_reviews)
