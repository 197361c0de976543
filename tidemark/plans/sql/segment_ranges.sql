SELECT topic, partition_id, segment_base, min(log_offset) AS first_offset, max(log_offset) + 1 AS until_offset,
       count(DISTINCT log_offset) AS record_count, min(record_ts) AS min_ts, max(record_ts) AS max_ts
FROM log_records GROUP BY topic, partition_id, segment_base
