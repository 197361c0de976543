WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
),
stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
),
lagged AS (
  SELECT s.namespace, s.root_path, s.group_id, s.topic,
         b.latest_offset - CASE WHEN s.next_offset < b.earliest_offset THEN b.earliest_offset
                                WHEN s.next_offset > b.latest_offset THEN b.latest_offset
                                ELSE s.next_offset END AS lag
  FROM stored s JOIN bounds b USING (topic, partition_id)
)
SELECT namespace, root_path, group_id, topic, count(*) AS partitions, CAST(sum(lag) AS BIGINT) AS total_lag, max(lag) AS max_lag
FROM lagged GROUP BY namespace, root_path, group_id, topic
