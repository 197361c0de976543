SELECT DISTINCT topic, partition_id, log_offset FROM log_records
WHERE topic IN ('clickstream', 'Payments', 'orders.v1')
