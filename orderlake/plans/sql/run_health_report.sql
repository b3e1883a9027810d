-- The 20 most recent audit rows.
SELECT run_id, dag_id, run_name, task_id, execution_date, start_ts, end_ts, duration_seconds, status, rows_read,
       rows_written, rows_rejected, dq_pass_rate, batch_id, error_message, created_at
FROM task_runs
ORDER BY created_at DESC NULLS LAST, run_id DESC
LIMIT 20
