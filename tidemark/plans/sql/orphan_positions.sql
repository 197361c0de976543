WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
), stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset, commit_id, committed_at
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
)
SELECT namespace, root_path, group_id, topic, partition_id, next_offset
FROM stored s ANTI JOIN bounds b USING (topic, partition_id)
