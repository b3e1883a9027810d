-- One staged line per batch and typed line id, from its latest copy (latest ingestion_ts, NULL
-- latest, then largest landing id), with line profit.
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
