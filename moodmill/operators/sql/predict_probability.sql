SELECT row_id, model_version, margin, p_pos, p_neg, sentiment_label, confidence FROM predicted_rows
