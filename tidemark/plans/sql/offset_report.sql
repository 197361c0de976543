WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
), stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset, commit_id, committed_at
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
), scoped AS (SELECT * FROM stored WHERE namespace = 'stream-core' AND root_path = '/kc/offsets' AND group_id = 'click-etl' AND topic IN ('clickstream', 'orders.v1')),
sub AS (SELECT * FROM bounds WHERE topic IN ('clickstream', 'orders.v1'))
SELECT b.topic, b.partition_id, b.earliest_offset, b.latest_offset, s.next_offset AS stored_offset,
       CASE WHEN s.next_offset IS NULL THEN b.earliest_offset
            WHEN s.next_offset < b.earliest_offset THEN b.earliest_offset
            WHEN s.next_offset > b.latest_offset THEN b.latest_offset
            ELSE s.next_offset END AS start_offset, b.latest_offset - (CASE WHEN s.next_offset IS NULL THEN b.earliest_offset
            WHEN s.next_offset < b.earliest_offset THEN b.earliest_offset
            WHEN s.next_offset > b.latest_offset THEN b.latest_offset
            ELSE s.next_offset END) AS pending, CASE WHEN s.next_offset IS NULL THEN 'missing'
            WHEN s.next_offset < b.earliest_offset THEN 'expired'
            WHEN s.next_offset > b.latest_offset THEN 'ahead'
            ELSE 'valid' END AS status
FROM sub b LEFT JOIN scoped s USING (topic, partition_id)
UNION ALL
SELECT s.topic, s.partition_id, NULL, NULL, s.next_offset, NULL, NULL, 'orphan'
FROM scoped s ANTI JOIN sub b USING (topic, partition_id)
