WITH filled AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id) AS prev
  FROM offset_commits WHERE next_offset IS NOT NULL
)
SELECT commit_id, namespace, root_path, group_id, topic, partition_id, prev AS previous_offset, next_offset,
       prev - next_offset AS rewind
FROM filled WHERE next_offset < prev
