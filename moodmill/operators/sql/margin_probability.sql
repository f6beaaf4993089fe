SELECT row_id, model_version, margin, p_pos, p_neg
FROM predicted_rows JOIN bundles USING (model_version) WHERE classifier = 'hinge'
