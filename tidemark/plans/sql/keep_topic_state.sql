SELECT topic, partition_id, record_key, log_offset, record_value, record_ts
FROM (SELECT DISTINCT topic, partition_id, log_offset, record_key, record_value, record_ts FROM log_records WHERE record_key IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY topic, partition_id, record_key ORDER BY log_offset DESC) = 1 AND record_value IS NOT NULL
