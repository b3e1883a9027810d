-- Landed lines of batches with at least one SUCCESS ledger row, unchanged.
SELECT r.*
FROM order_lines_raw r
WHERE r.load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS')
