SELECT topic, partition_id, min(log_offset) AS earliest_offset
FROM log_records GROUP BY topic, partition_id
