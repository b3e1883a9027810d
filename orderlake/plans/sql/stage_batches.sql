-- Rows per confirmed batch and staged table, 0 included.
WITH stg_orders AS (
WITH confirmed AS (SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS')),
typed AS (
    SELECT id, load_batch_id, ingestion_ts,
           CASE WHEN try_cast(trim(order_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_id) AS DECIMAL(38,18)) AS BIGINT) END AS order_id,
           CASE WHEN try_cast(trim(order_customer_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_customer_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_customer_id) AS DECIMAL(38,18)) AS BIGINT) END AS order_customer_id,
           try_strptime(order_date, '%m/%d/%Y %H:%M') AS order_date,
           order_status, type AS order_type, order_region, order_city, order_state, order_country, order_zipcode,
           try_strptime(shipping_date, '%m/%d/%Y %H:%M') AS shipping_date,
           shipping_mode,
           CASE WHEN try_cast(trim(days_for_shipping_real) AS DECIMAL(38,18)) = floor(try_cast(trim(days_for_shipping_real) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(days_for_shipping_real) AS DECIMAL(38,18)) AS INTEGER) END AS days_for_shipping_real,
           CASE WHEN try_cast(trim(days_for_shipment_scheduled) AS DECIMAL(38,18)) = floor(try_cast(trim(days_for_shipment_scheduled) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(days_for_shipment_scheduled) AS DECIMAL(38,18)) AS INTEGER) END AS days_for_shipment_scheduled,
           CASE WHEN try_cast(trim(late_delivery_risk) AS DECIMAL(38,18)) = floor(try_cast(trim(late_delivery_risk) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(late_delivery_risk) AS DECIMAL(38,18)) AS INTEGER) END AS late_delivery_risk,
           delivery_status,
           try_cast(try_cast(trim(sales) AS DECIMAL(38,18)) AS DECIMAL(12,2)) AS sales_amount,
           try_cast(try_cast(trim(benefit_per_order) AS DECIMAL(38,18)) AS DECIMAL(12,2)) AS benefit_per_order,
           try_cast(try_cast(trim(sales_per_customer) AS DECIMAL(38,18)) AS DECIMAL(12,2)) AS sales_per_customer,
           try_cast(try_cast(trim(order_profit_per_order) AS DECIMAL(38,18)) AS DECIMAL(12,2)) AS order_profit,
           market,
           try_cast(try_cast(trim(latitude) AS DECIMAL(38,18)) AS DECIMAL(10,6)) AS latitude,
           try_cast(try_cast(trim(longitude) AS DECIMAL(38,18)) AS DECIMAL(10,6)) AS longitude
    FROM confirmed),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY load_batch_id, order_id
                                 ORDER BY ingestion_ts ASC NULLS LAST, id ASC) AS rn
    FROM typed)
SELECT load_batch_id, order_id, order_customer_id, order_date, order_status, order_type, order_region, order_city,
       order_state, order_country, order_zipcode, shipping_date, shipping_mode, days_for_shipping_real,
       days_for_shipment_scheduled,
       days_for_shipping_real - days_for_shipment_scheduled AS delivery_delay_days,
       CASE WHEN days_for_shipping_real - days_for_shipment_scheduled > 0 THEN 1
            WHEN days_for_shipping_real - days_for_shipment_scheduled <= 0 THEN 0 END AS is_late_flag,
       late_delivery_risk, delivery_status, sales_amount, benefit_per_order, sales_per_customer, order_profit,
       try_cast(round_even(CAST(order_profit AS DECIMAL(38,18)) / nullif(CAST(sales_amount AS DECIMAL(38,18)), 0), 6)
                AS DECIMAL(8,4)) AS profit_margin_pct,
       market, latitude, longitude
FROM ranked WHERE rn = 1
),
stg_order_items AS (
WITH confirmed AS (SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS')),
typed AS (
    SELECT id, load_batch_id, ingestion_ts,
           CASE WHEN try_cast(trim(order_item_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS BIGINT) END AS order_item_id,
           CASE WHEN try_cast(trim(order_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_id) AS DECIMAL(38,18)) AS BIGINT) END AS order_id,
           CASE WHEN try_cast(trim(product_card_id) AS DECIMAL(38,18)) = floor(try_cast(trim(product_card_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(product_card_id) AS DECIMAL(38,18)) AS BIGINT) END AS product_card_id,
           CASE WHEN try_cast(trim(department_id) AS DECIMAL(38,18)) = floor(try_cast(trim(department_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(department_id) AS DECIMAL(38,18)) AS BIGINT) END AS department_id,
           CASE WHEN try_cast(trim(order_item_quantity) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_quantity) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_quantity) AS DECIMAL(38,18)) AS INTEGER) END AS order_item_quantity,
           try_cast(try_cast(trim(order_item_product_price) AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS order_item_product_price,
           try_cast(try_cast(trim(order_item_discount) AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS order_item_discount,
           try_cast(try_cast(trim(order_item_discount_rate) AS DECIMAL(38,18)) AS DECIMAL(8,4)) AS order_item_discount_rate,
           try_cast(try_cast(trim(order_item_total) AS DECIMAL(38,18)) AS DECIMAL(12,2)) AS order_item_total,
           try_cast(try_cast(trim(order_item_profit_ratio) AS DECIMAL(38,18)) AS DECIMAL(8,4)) AS order_item_profit_ratio
    FROM confirmed),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY load_batch_id, order_item_id
                                 ORDER BY ingestion_ts DESC NULLS FIRST, id DESC) AS rn
    FROM typed)
SELECT load_batch_id, order_item_id, order_id, product_card_id, department_id, order_item_quantity,
       order_item_product_price, order_item_discount, order_item_discount_rate, order_item_total,
       order_item_profit_ratio,
       try_cast(round(order_item_total * order_item_profit_ratio, 2) AS DECIMAL(12,2)) AS order_item_profit
FROM ranked WHERE rn = 1
),
stg_customers AS (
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
),
stg_products AS (
WITH confirmed AS (SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS')),
typed AS (
    SELECT *, CASE WHEN try_cast(trim(product_card_id) AS DECIMAL(38,18)) = floor(try_cast(trim(product_card_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(product_card_id) AS DECIMAL(38,18)) AS BIGINT) END AS product_key_typed FROM confirmed),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY load_batch_id, product_key_typed
                                 ORDER BY ingestion_ts DESC NULLS FIRST, id DESC) AS rn
    FROM typed)
SELECT load_batch_id, product_key_typed AS product_card_id, product_name,
       try_cast(try_cast(trim(product_price) AS DECIMAL(38,18)) AS DECIMAL(10,2)) AS product_price, product_status,
       CASE WHEN try_cast(trim(category_id) AS DECIMAL(38,18)) = floor(try_cast(trim(category_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(category_id) AS DECIMAL(38,18)) AS BIGINT) END AS category_id, category_name,
       CASE WHEN try_cast(trim(department_id) AS DECIMAL(38,18)) = floor(try_cast(trim(department_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(department_id) AS DECIMAL(38,18)) AS BIGINT) END AS department_id, department_name, product_image
FROM ranked WHERE rn = 1
),
latest AS (
    SELECT load_batch_id, CASE WHEN try_cast(trim(department_id) AS DECIMAL(38,18)) = floor(try_cast(trim(department_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(department_id) AS DECIMAL(38,18)) AS BIGINT) END AS department_id,
           row_number() OVER (PARTITION BY load_batch_id, CASE WHEN try_cast(trim(order_item_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS BIGINT) END
                              ORDER BY ingestion_ts DESC NULLS FIRST, id DESC) AS rn
    FROM (SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS'))),
stg_suppliers AS (
    SELECT DISTINCT load_batch_id, department_id FROM latest WHERE rn = 1 AND department_id IS NOT NULL),
batches AS (SELECT DISTINCT batch_id AS load_batch_id FROM load_ledger WHERE status = 'SUCCESS'),
counts AS (
    SELECT load_batch_id, 'stg_orders' AS table_name, count(*) AS n FROM stg_orders GROUP BY ALL
    UNION ALL SELECT load_batch_id, 'stg_order_items', count(*) FROM stg_order_items GROUP BY ALL
    UNION ALL SELECT load_batch_id, 'stg_customers', count(*) FROM stg_customers GROUP BY ALL
    UNION ALL SELECT load_batch_id, 'stg_products', count(*) FROM stg_products GROUP BY ALL
    UNION ALL SELECT load_batch_id, 'stg_suppliers', count(*) FROM stg_suppliers GROUP BY ALL),
grid AS (
    SELECT load_batch_id, table_name FROM batches,
    (VALUES ('stg_orders'), ('stg_order_items'), ('stg_customers'), ('stg_products'), ('stg_suppliers')) t(table_name))
SELECT g.load_batch_id, g.table_name, coalesce(c.n, 0) AS rows
FROM grid g LEFT JOIN counts c USING (load_batch_id, table_name)
