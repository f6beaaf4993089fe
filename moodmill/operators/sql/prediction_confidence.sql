SELECT row_id, confidence, p_pos, p_neg FROM predicted_rows WHERE is_served
