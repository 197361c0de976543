WITH filled AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id) AS prev
  FROM offset_commits WHERE next_offset IS NOT NULL
),
recs AS (SELECT DISTINCT topic, partition_id, log_offset FROM log_records)
SELECT f.commit_id, f.prev AS from_offset, f.next_offset AS until_offset, count(r.log_offset) AS records
FROM filled f LEFT JOIN recs r
  ON r.topic = f.topic AND r.partition_id = f.partition_id AND r.log_offset >= f.prev AND r.log_offset < f.next_offset
WHERE f.next_offset > f.prev
GROUP BY f.commit_id, f.prev, f.next_offset
