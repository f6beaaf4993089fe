SELECT record_id, topic_shard, topic_offset,
       event_id, customer_id, text, channel, timestamp_utc, metadata, malformed
FROM raw_events
