SELECT topic, partition_id, log_offset, count(*) AS copies
FROM log_records GROUP BY topic, partition_id, log_offset HAVING count(*) > 1
