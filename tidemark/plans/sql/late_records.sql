WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, record_ts FROM log_records),
m AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, partition_id ORDER BY log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_ts
  FROM r
)
SELECT topic, partition_id, log_offset, record_ts, high_water_ts,
       (epoch_us(high_water_ts) - epoch_us(record_ts)) / 1000000.0 AS late_by_seconds
FROM m
WHERE epoch_us(high_water_ts) - epoch_us(record_ts) > CAST(3600 AS BIGINT) * 1000000
