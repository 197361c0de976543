WITH newest AS (
  SELECT topic, partition_id, snapshot_at, log_start_offset, log_end_offset, leader_id
  FROM (SELECT DISTINCT topic, partition_id, snapshot_at, log_start_offset, log_end_offset, leader_id FROM partition_meta)
  QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY snapshot_at DESC) = 1
), stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset, commit_id, committed_at
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
), scoped AS (SELECT * FROM stored WHERE namespace = 'stream-core' AND root_path = '/kc/offsets' AND group_id = 'click-etl'),
bounds AS (SELECT topic, partition_id, log_start_offset AS earliest_offset, log_end_offset AS latest_offset FROM newest)
SELECT b.topic, b.partition_id, CASE WHEN s.next_offset IS NULL THEN b.earliest_offset
            WHEN s.next_offset < b.earliest_offset THEN b.earliest_offset
            WHEN s.next_offset > b.latest_offset THEN b.latest_offset
            ELSE s.next_offset END AS next_offset
FROM bounds b LEFT JOIN scoped s USING (topic, partition_id)
WHERE b.topic IN ('clickstream', 'orders.v1')
