-- Per job, task and month of execution: attempts, outcomes and durations of successful runs.
SELECT dag_id, task_id, date_trunc('month', execution_date)::DATE AS month,
       count(*) AS attempts,
       count(*) FILTER (WHERE lower(status) = 'success') AS successes,
       count(*) FILTER (WHERE lower(status) = 'failed') AS failures,
       count(*) FILTER (WHERE lower(status) = 'skipped') AS skipped,
       avg(duration_seconds) FILTER (WHERE lower(status) = 'success') AS avg_seconds,
       max(duration_seconds) FILTER (WHERE lower(status) = 'success') AS max_seconds,
       coalesce(sum(rows_written) FILTER (WHERE lower(status) = 'success'), 0) AS rows_written
FROM task_runs
GROUP BY ALL
