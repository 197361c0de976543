WITH newest AS (
  SELECT topic, partition_id, snapshot_at, log_start_offset, log_end_offset, leader_id
  FROM (SELECT DISTINCT topic, partition_id, snapshot_at, log_start_offset, log_end_offset, leader_id FROM partition_meta)
  QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY snapshot_at DESC) = 1
)
SELECT * FROM newest
