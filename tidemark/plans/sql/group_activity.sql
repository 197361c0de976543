SELECT namespace, root_path, group_id, count(*) AS commits,
       count(DISTINCT (topic, partition_id)) AS partitions,
       min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at, max(commit_id) AS last_commit_id
FROM offset_commits GROUP BY namespace, root_path, group_id
