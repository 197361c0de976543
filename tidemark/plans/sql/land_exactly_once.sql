SELECT DISTINCT topic, partition_id, log_offset, record_key, record_value, record_ts, CAST(record_ts AS DATE) AS record_day
FROM log_records
