SELECT commit_id, namespace, root_path, group_id, topic, partition_id, committed_at
FROM offset_commits WHERE next_offset IS NULL
