SELECT asked.record_id, asked.event_id, count(answer.record_id) AS n_answers,
       min(epoch_us(answer.arrived_at) - epoch_us(asked.arrived_at)) AS delay_micros,
       n_answers = 0 AS overdue
FROM raw_events AS asked
LEFT JOIN enriched_messages AS answer
       ON answer.event_id = asked.event_id
      AND answer.arrived_at BETWEEN asked.arrived_at AND asked.arrived_at + INTERVAL 10 MINUTES
WHERE asked.event_id IS NOT NULL GROUP BY 1, 2
