SELECT num_features,
       coalesce(sum(size), 0)::BIGINT AS n_tokens,
       count(*) FILTER (size > 0) AS n_buckets_used,
       coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS n_colliding,
       max(size) AS max_bucket_tokens,
       sum(if(size > 1, occurrences, 0)) / nullif(sum(occurrences), 0) AS colliding_share
FROM (SELECT num_features, count(DISTINCT token) AS size, count(token) AS occurrences
      FROM unnest([4096, 65536, 262144, 1048576]) AS widths(num_features)
      LEFT JOIN tokens ON origin = 'corpus'
      GROUP BY num_features, hash % num_features)
GROUP BY num_features
