SELECT DISTINCT topic, partition_id, log_offset, record_key, record_value, record_ts, segment_base
FROM log_records
