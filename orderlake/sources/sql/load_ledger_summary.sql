-- Per source file: attempts, successes, failures, last status, rows of the last success, span and seconds.
WITH ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY source_file ORDER BY start_ts DESC NULLS LAST, id DESC) AS rn,
         row_number() OVER (PARTITION BY source_file, status = 'SUCCESS'
                            ORDER BY start_ts DESC NULLS LAST, id DESC) AS rn_status
  FROM load_ledger)
SELECT source_file,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE status = 'FAILED') AS failures,
       max(CASE WHEN rn = 1 THEN status END) AS last_status,
       max(CASE WHEN status = 'SUCCESS' AND rn_status = 1 THEN rows_loaded END) AS last_success_rows,
       min(start_ts) AS first_start,
       max(end_ts) AS last_end,
       coalesce(sum(duration_seconds), 0) AS total_seconds
FROM ordered
GROUP BY source_file
