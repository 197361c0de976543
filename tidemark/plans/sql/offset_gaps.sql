WITH d AS (SELECT DISTINCT topic, partition_id, log_offset FROM log_records),
p AS (SELECT topic, partition_id, log_offset,
             lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS prev FROM d)
SELECT topic, partition_id, prev + 1 AS gap_from, log_offset AS gap_until, log_offset - prev - 1 AS missing
FROM p WHERE log_offset - prev > 1
