WITH bounds AS (
  SELECT topic, partition_id, min(log_offset) AS earliest_offset, max(log_offset) + 1 AS latest_offset
  FROM log_records GROUP BY topic, partition_id
), stored AS (
  SELECT namespace, root_path, group_id, topic, partition_id, next_offset, commit_id, committed_at
  FROM offset_commits WHERE next_offset IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY namespace, root_path, group_id, topic, partition_id ORDER BY commit_id DESC) = 1
), scoped AS (
  SELECT * FROM stored WHERE namespace = 'stream-core' AND root_path = '/kc/offsets' AND group_id = 'click-etl' AND topic IN ('clickstream', 'orders.v1')
),
starts AS (
  SELECT b.topic, b.partition_id, CASE WHEN s.next_offset IS NULL THEN b.earliest_offset
            WHEN s.next_offset < b.earliest_offset THEN b.earliest_offset
            WHEN s.next_offset > b.latest_offset THEN b.latest_offset
            ELSE s.next_offset END AS start_offset
  FROM bounds b LEFT JOIN scoped s USING (topic, partition_id)
  WHERE b.topic IN ('clickstream', 'orders.v1')
),
recs AS (SELECT DISTINCT topic, partition_id, log_offset FROM log_records),
ranges AS (
  SELECT st.topic, st.partition_id, st.start_offset AS from_offset,
         coalesce(max(r.log_offset) + 1, st.start_offset) AS until_offset,
         count(r.log_offset) AS record_count
  FROM starts st LEFT JOIN recs r
    ON r.topic = st.topic AND r.partition_id = st.partition_id AND r.log_offset >= st.start_offset
  GROUP BY st.topic, st.partition_id, st.start_offset
)
SELECT CAST(coalesce(sum(record_count), 0) AS BIGINT) AS record_count FROM ranges
