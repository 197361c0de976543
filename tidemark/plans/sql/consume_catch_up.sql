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
),
c AS (SELECT * FROM cfg WHERE config_id = 103),
starts AS (
  SELECT b.topic, b.partition_id, CASE WHEN s.next_offset IS NULL THEN b.earliest_offset
            WHEN s.next_offset < b.earliest_offset THEN b.earliest_offset
            WHEN s.next_offset > b.latest_offset THEN b.latest_offset
            ELSE s.next_offset END AS start_offset
  FROM c JOIN bounds b ON b.topic = c.topic
  LEFT JOIN stored s ON s.namespace = c.namespace AND s.root_path = c.root_path AND s.group_id = c.group_id
                    AND s.topic = b.topic AND s.partition_id = b.partition_id
),
recs AS (SELECT DISTINCT topic, partition_id, log_offset FROM log_records)
SELECT st.topic, st.partition_id, st.start_offset AS from_offset,
       coalesce(max(r.log_offset) + 1, st.start_offset) AS until_offset, count(r.log_offset) AS record_count
FROM starts st LEFT JOIN recs r ON r.topic = st.topic AND r.partition_id = st.partition_id AND r.log_offset >= st.start_offset
GROUP BY st.topic, st.partition_id, st.start_offset
