SELECT record_id, topic_shard, topic_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
       md5(value) AS value_md5
FROM reviews_raw
