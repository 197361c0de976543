SELECT topic, partition_id, max(log_offset) + 1 AS latest_offset
FROM log_records GROUP BY topic, partition_id
