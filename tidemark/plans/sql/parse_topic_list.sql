WITH cfg AS (
  SELECT c.config_id, c.namespace, c.root_path, c.group_id, c.reset_policy, t.topic
  FROM consumer_configs c,
       unnest(list_distinct(list_filter(list_transform(string_split(c.topics, ','), lambda x: trim(x)), lambda x: x <> ''))) AS t(topic)
)
SELECT config_id, topic FROM cfg
