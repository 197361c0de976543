WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
), stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset, commit_id, committed_at
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
), live AS (
  SELECT s.namespace, s.root_path, s.group_id, s.topic, s.partition_id, s.next_offset AS stored_offset,
         b.earliest_offset, b.latest_offset, CASE WHEN s.next_offset IS NULL THEN b.earliest_offset
            WHEN s.next_offset < b.earliest_offset THEN b.earliest_offset
            WHEN s.next_offset > b.latest_offset THEN b.latest_offset
            ELSE s.next_offset END AS start_offset
  FROM stored s JOIN bounds b USING (topic, partition_id)
)
SELECT namespace, root_path, group_id, topic, partition_id, stored_offset, latest_offset,
       stored_offset - latest_offset AS ahead_by
FROM live WHERE stored_offset > latest_offset
