WITH l AS (SELECT DISTINCT topic, partition_id FROM log_records),
m AS (SELECT DISTINCT topic, partition_id FROM partition_meta)
SELECT coalesce(l.topic, m.topic) AS topic, coalesce(l.partition_id, m.partition_id) AS partition_id,
       l.topic IS NOT NULL AS has_records, m.topic IS NOT NULL AS in_broker
FROM l FULL OUTER JOIN m ON l.topic = m.topic AND l.partition_id = m.partition_id
