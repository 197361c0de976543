WITH r AS (
  SELECT DISTINCT topic, partition_id, log_offset, record_ts FROM log_records
  WHERE topic IN (SELECT trim(unnest(string_split(topics, ','))) FROM consumer_configs WHERE config_id = 103)
), b AS (
  SELECT topic, partition_id, max(log_offset) + 1 AS until_offset,
         min(log_offset) FILTER (record_ts >= TIMESTAMPTZ '2026-11-06 00:00:00+00') AS since
  FROM r GROUP BY ALL
)
SELECT topic, partition_id, coalesce(since, until_offset) AS from_offset, until_offset,
       count(*) FILTER (log_offset >= since) AS record_count
FROM b JOIN r USING (topic, partition_id)
GROUP BY ALL
