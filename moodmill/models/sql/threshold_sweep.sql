SELECT pos_percent::INT AS pos_percent, neg_percent::INT AS neg_percent,
       count(*) FILTER (called = 'positive') AS n_positive,
       count(*) FILTER (called = 'neutral') AS n_neutral,
       count(*) FILTER (called = 'negative') AS n_negative,
       count(*) FILTER (called = label) AS n_correct,
       (n_positive + n_negative) / nullif(count(called), 0) AS coverage,
       n_correct / nullif(n_positive + n_negative, 0) AS accuracy
FROM (SELECT *, CASE WHEN p_pos >= pos_percent / 100 THEN 'positive'
                     WHEN p_pos <= neg_percent / 100 THEN 'negative'
                     WHEN p_pos IS NOT NULL THEN 'neutral' END AS called
      FROM (FROM range(50, 100, 5) AS p(pos_percent), range(5, 55, 5) AS n(neg_percent))
      LEFT JOIN predicted_lines ON is_served)
GROUP BY 1, 2
