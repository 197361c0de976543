WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
), newest AS (
  SELECT topic, partition_id, snapshot_at, log_start_offset, log_end_offset, leader_id
  FROM (SELECT DISTINCT topic, partition_id, snapshot_at, log_start_offset, log_end_offset, leader_id FROM partition_meta)
  QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY snapshot_at DESC) = 1
)
SELECT coalesce(b.topic, n.topic) AS topic, coalesce(b.partition_id, n.partition_id) AS partition_id,
       b.earliest_offset AS log_earliest, b.latest_offset AS log_latest,
       n.log_start_offset AS broker_start, n.log_end_offset AS broker_end,
       n.log_start_offset - b.earliest_offset AS start_diff, n.log_end_offset - b.latest_offset AS end_diff
FROM bounds b FULL OUTER JOIN newest n ON b.topic = n.topic AND b.partition_id = n.partition_id
