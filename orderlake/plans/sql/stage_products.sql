-- Each product's latest catalogue attributes per batch.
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
