-- Each customer's latest attributes per batch (latest ingestion_ts, NULL latest, then largest
-- landing id), fingerprinted on the six tracked fields.
WITH confirmed AS (SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS')),
typed AS (
    SELECT *, CASE WHEN try_cast(trim(customer_id) AS DECIMAL(38,18)) = floor(try_cast(trim(customer_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(customer_id) AS DECIMAL(38,18)) AS BIGINT) END AS customer_key_typed FROM confirmed),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY load_batch_id, customer_key_typed
                                 ORDER BY ingestion_ts DESC NULLS FIRST, id DESC) AS rn
    FROM typed)
SELECT load_batch_id, customer_key_typed AS customer_id, customer_fname, customer_lname, customer_email,
       customer_segment, customer_city, customer_state, customer_country, customer_zipcode, customer_street,
       md5(concat_ws('|', coalesce(lower(regexp_replace(customer_segment, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_country, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_zipcode, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_street, '^\s+|\s+$', '', 'g')), 'NULL'))) AS row_hash
FROM ranked WHERE rn = 1
