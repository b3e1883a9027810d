-- Newest SUCCESS batch per source file (NULL start_ts oldest), with the file's SUCCESS count.
WITH ok AS (SELECT * FROM load_ledger WHERE status = 'SUCCESS'),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY source_file ORDER BY start_ts DESC NULLS LAST, batch_id DESC, id DESC) AS rn,
         count(*) OVER (PARTITION BY source_file) AS successes
  FROM ok)
SELECT source_file, batch_id, rows_loaded, start_ts, successes FROM ranked WHERE rn = 1
