-- Customers whose versioned history breaks a rule, one row per customer and problem.
WITH v AS (
    SELECT *,
           max(coalesce(effective_to, DATE '9999-12-31')) OVER (
               PARTITION BY customer_id ORDER BY effective_from, customer_key
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_to,
           md5(concat_ws('|', coalesce(lower(regexp_replace(customer_segment, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_country, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_zipcode, '^\s+|\s+$', '', 'g')), 'NULL'), coalesce(lower(regexp_replace(customer_street, '^\s+|\s+$', '', 'g')), 'NULL'))) AS fresh_hash
    FROM customer_versions),
per AS (
    SELECT customer_id, count(*) AS versions,
           count(*) FILTER (WHERE is_current = 1) AS current_rows,
           coalesce(bool_or((is_current = 1 AND effective_to IS NOT NULL)
                            OR (is_current = 0 AND effective_to IS NULL)), false) AS open_closed,
           coalesce(bool_or(effective_to < effective_from), false) AS bad_interval,
           coalesce(bool_or(effective_from <= earlier_to), false) AS overlap,
           coalesce(bool_or(row_hash <> fresh_hash), false) AS hash_mismatch
    FROM v GROUP BY customer_id)
SELECT customer_id, 'multiple_current' AS problem, versions FROM per WHERE current_rows >= 2
UNION ALL SELECT customer_id, 'no_current', versions FROM per WHERE current_rows = 0
UNION ALL SELECT customer_id, 'open_closed', versions FROM per WHERE open_closed
UNION ALL SELECT customer_id, 'bad_interval', versions FROM per WHERE bad_interval
UNION ALL SELECT customer_id, 'overlap', versions FROM per WHERE overlap
UNION ALL SELECT customer_id, 'hash_mismatch', versions FROM per WHERE hash_mismatch
