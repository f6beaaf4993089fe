SELECT model_version, classifier, num_features, intercept, pos_threshold, neg_threshold,
       weights.*, labels.*
FROM bundles,
     LATERAL (SELECT count(*) FILTER (weight <> 0) AS n_weights,
                     coalesce(sum(abs(weight)), 0) AS abs_weight_sum
              FROM model_weights WHERE model_version = bundles.model_version) AS weights,
     LATERAL (SELECT count(*) FILTER (sentiment_score = -1) AS n_negative,
                     count(*) FILTER (sentiment_score = 0) AS n_neutral,
                     count(*) FILTER (sentiment_score = 1) AS n_positive
              FROM predicted_rows WHERE model_version = bundles.model_version) AS labels
