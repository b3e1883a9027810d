-- Landing files without a SUCCESS load of the same name, with attempts and the last attempt's outcome.
WITH last_attempt AS (
  SELECT source_file, status, error_message,
         row_number() OVER (PARTITION BY source_file ORDER BY start_ts DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY source_file) AS attempts
  FROM load_ledger)
SELECT f.file_name, f.size_bytes, f.arrived_at, coalesce(a.attempts, 0) AS attempts,
       a.status AS last_status, a.error_message AS last_error
FROM landing_files f
LEFT JOIN last_attempt a ON a.source_file = f.file_name AND a.rn = 1
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.status = 'SUCCESS' AND l.source_file = f.file_name)
