-- The mode list with keys numbered in mode-name order.
SELECT CAST(row_number() OVER (ORDER BY shipping_mode_name) AS INTEGER) AS shipping_mode_key, shipping_mode_name,
       avg_days_committed, service_tier
FROM (SELECT DISTINCT ON (shipping_mode_name) * FROM shipping_modes ORDER BY shipping_mode_name)
