-- Final status of each daily run from the last attempt of each of its five load steps.
WITH steps AS (
  SELECT * FROM task_runs
  WHERE task_id IN ('load_raw', 'run_staging', 'run_dq_checks', 'load_warehouse', 'load_marts')),
attempts AS (
  SELECT *,
         row_number() OVER (PARTITION BY dag_id, run_name, task_id ORDER BY start_ts DESC NULLS LAST, run_id DESC) AS rn,
         count(*) OVER (PARTITION BY dag_id, run_name, task_id) AS n
  FROM steps),
per_run AS (
  SELECT dag_id, run_name,
         count(*) FILTER (WHERE rn = 1) AS steps,
         count(*) FILTER (WHERE rn = 1 AND status = 'failed') AS failed_steps,
         count(*) FILTER (WHERE rn = 1 AND status = 'skipped') AS skipped_steps,
         count(*) FILTER (WHERE rn = 1 AND n > 1) AS retried_steps,
         min(start_ts) AS started, max(end_ts) AS ended
  FROM attempts GROUP BY dag_id, run_name)
SELECT dag_id, run_name, steps, failed_steps, skipped_steps, retried_steps,
       CASE WHEN failed_steps > 0 THEN 'failed' WHEN skipped_steps > 0 THEN 'blocked'
            WHEN steps < 5 THEN 'incomplete' ELSE 'success' END AS status,
       started, ended
FROM per_run
