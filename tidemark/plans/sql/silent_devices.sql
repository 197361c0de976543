WITH r AS (
  SELECT DISTINCT record_key, record_ts FROM log_records
  WHERE topic = 'device-telemetry' AND record_key IS NOT NULL AND record_ts IS NOT NULL
), n AS (
  SELECT record_key, record_ts AS silent_from, lead(record_ts) OVER (PARTITION BY record_key ORDER BY record_ts) AS silent_until
  FROM r
)
SELECT record_key, silent_from, silent_until FROM n
WHERE coalesce(silent_until, (SELECT max(record_ts) FROM r)) - silent_from > INTERVAL 24 HOUR
