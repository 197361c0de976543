WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
), cfg AS (
  SELECT c.config_id, c.namespace, c.root_path, c.group_id, c.reset_policy, t.topic
  FROM consumer_configs c,
       unnest(list_distinct(list_filter(list_transform(string_split(c.topics, ','), lambda x: trim(x)), lambda x: x <> ''))) AS t(topic)
)
SELECT c.namespace, c.root_path, c.group_id, b.topic, b.partition_id,
       CASE lower(c.reset_policy) WHEN 'smallest' THEN b.earliest_offset ELSE b.latest_offset END AS next_offset
FROM cfg c JOIN bounds b ON b.topic = c.topic
WHERE c.config_id = 105 AND lower(c.reset_policy) IN ('smallest', 'largest')
