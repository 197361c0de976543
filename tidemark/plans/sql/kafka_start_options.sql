WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
),
stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
),
cfg AS (
  SELECT c.config_id, c.namespace, c.root_path, c.group_id, t.topic
  FROM consumer_configs c,
       unnest(list_distinct(list_filter(list_transform(string_split(c.topics, ','), lambda x: trim(x)), lambda x: x <> ''))) AS t(topic)
),
j AS (
  SELECT c.config_id, b.topic, b.partition_id,
         CASE WHEN s.next_offset IS NULL OR s.next_offset < b.earliest_offset THEN b.earliest_offset
              WHEN s.next_offset > b.latest_offset THEN b.latest_offset
              ELSE s.next_offset END AS start_offset
  FROM cfg c JOIN bounds b ON b.topic = c.topic
  LEFT JOIN stored s ON s.namespace = c.namespace AND s.root_path = c.root_path AND s.group_id = c.group_id
                    AND s.topic = b.topic AND s.partition_id = b.partition_id
),
t AS (
  SELECT config_id, topic,
         '[' || string_agg(CAST(partition_id AS VARCHAR), ',' ORDER BY partition_id) || ']' AS parts,
         '{' || string_agg('"' || partition_id || '":' || start_offset, ',' ORDER BY partition_id) || '}' AS offs
  FROM j GROUP BY config_id, topic
),
o AS (
  SELECT config_id,
         '{' || string_agg(to_json(topic)::VARCHAR || ':' || parts, ',' ORDER BY topic COLLATE C) || '}' AS assign,
         '{' || string_agg(to_json(topic)::VARCHAR || ':' || offs, ',' ORDER BY topic COLLATE C) || '}' AS starting_offsets
  FROM t GROUP BY config_id
)
SELECT c.config_id, c.brokers, o.assign, o.starting_offsets FROM consumer_configs c JOIN o USING (config_id)
