SELECT row_id, sentiment_label, sentiment_score, confidence, model_version
FROM predicted_rows WHERE is_served
