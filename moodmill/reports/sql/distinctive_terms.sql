WITH counts AS (
    SELECT own, token,
           count(DISTINCT id) FILTER (sentiment_label = own) AS n_with,
           count(DISTINCT id) FILTER (sentiment_label <> own) AS n_other,
           (n_with + 1) / (n_other + 1) AS odds
    FROM tokens JOIN stored_reviews ON origin = 'store' AND id = store_id,
         unnest(['negative', 'positive']) AS sides(own)
    WHERE sentiment_label IN ('negative', 'positive')
    GROUP BY own, token HAVING n_with >= 5
)
SELECT own AS sentiment_label,
       row_number() OVER (PARTITION BY own ORDER BY odds DESC, n_with DESC, token)::INT
           AS term_rank,
       token, n_with, n_other, odds
FROM counts QUALIFY term_rank <= 50
