WITH stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset, commit_id, committed_at
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
),
known AS (SELECT topic, partition_id FROM log_records UNION SELECT topic, partition_id FROM partition_meta)
SELECT namespace, root_path, group_id, topic, partition_id, next_offset
FROM stored s ANTI JOIN known k USING (topic, partition_id)
