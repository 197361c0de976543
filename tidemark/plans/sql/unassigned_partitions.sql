WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
), stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset, commit_id, committed_at
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
), cfg AS (
  SELECT c.config_id, c.namespace, c.root_path, c.group_id, c.reset_policy, t.topic
  FROM consumer_configs c,
       unnest(list_distinct(list_filter(list_transform(string_split(c.topics, ','), lambda x: trim(x)), lambda x: x <> ''))) AS t(topic)
)
SELECT c.config_id, b.topic, b.partition_id, b.earliest_offset
FROM cfg c JOIN bounds b ON b.topic = c.topic
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.namespace = c.namespace AND s.root_path = c.root_path
                  AND s.group_id = c.group_id AND s.topic = b.topic AND s.partition_id = b.partition_id)
