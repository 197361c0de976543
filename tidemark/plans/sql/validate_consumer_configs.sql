WITH cfg AS (
  SELECT c.config_id, c.namespace, c.root_path, c.group_id, c.reset_policy, t.topic
  FROM consumer_configs c,
       unnest(list_distinct(list_filter(list_transform(string_split(c.topics, ','), lambda x: trim(x)), lambda x: x <> ''))) AS t(topic)
), known AS (SELECT topic FROM log_records UNION SELECT topic FROM partition_meta),
per AS (
  SELECT c.config_id, count(*) AS n, count(*) FILTER (WHERE k.topic IS NULL) AS unknown
  FROM cfg c LEFT JOIN known k ON k.topic = c.topic GROUP BY c.config_id
)
SELECT c.config_id,
       coalesce(p.n, 0) > 0 AND p.unknown = 0 AS valid,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'no_topics' WHEN p.unknown > 0 THEN 'unknown_topic' END AS reason,
       CAST(coalesce(p.n, 0) AS INTEGER) AS topic_count,
       CASE WHEN lower(c.reset_policy) IN ('smallest', 'largest') THEN lower(c.reset_policy) END AS effective_policy
FROM consumer_configs c LEFT JOIN per p USING (config_id)
