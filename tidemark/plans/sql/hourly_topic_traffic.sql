SELECT topic, date_trunc('hour', record_ts) AS hour_start, count(*) AS record_count,
       count(*) FILTER (record_value IS NULL) AS tombstones, coalesce(sum(octet_length(record_value)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT topic, partition_id, log_offset, record_value, record_ts FROM log_records)
GROUP BY ALL
