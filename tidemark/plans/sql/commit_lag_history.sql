WITH polls AS (SELECT DISTINCT topic, partition_id, snapshot_at, log_end_offset FROM partition_meta),
m AS (
  SELECT c.commit_id, c.next_offset, p.snapshot_at, p.log_end_offset
  FROM offset_commits c JOIN polls p
    ON p.topic = c.topic AND p.partition_id = c.partition_id AND p.snapshot_at <= c.committed_at
  WHERE c.next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.commit_id ORDER BY p.snapshot_at DESC) = 1
)
SELECT commit_id, snapshot_at, log_end_offset, log_end_offset - next_offset AS lag FROM m
