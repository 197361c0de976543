SELECT topic, partition_id, newest AS segment_base, min(log_offset) AS first_offset, max(log_offset) + 1 AS until_offset,
       count(DISTINCT log_offset) AS records, CAST(count(*) - count(DISTINCT log_offset) AS BIGINT) AS surplus_rows
FROM (SELECT topic, partition_id, log_offset, count(*) OVER w AS n, max(segment_base) OVER w AS newest
      FROM log_records WINDOW w AS (PARTITION BY topic, partition_id, log_offset))
WHERE n > 1
GROUP BY topic, partition_id, newest
