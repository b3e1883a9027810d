-- Order lines landed more than once across confirmed batches, and whether the copies differ.
WITH confirmed AS (SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS')),
keyed AS (
    SELECT *, CASE WHEN try_cast(trim(order_item_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS BIGINT) END AS item_key,
           row_number() OVER (PARTITION BY CASE WHEN try_cast(trim(order_item_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS BIGINT) END
                              ORDER BY ingestion_ts ASC NULLS LAST, id ASC) AS first_rank,
           row_number() OVER (PARTITION BY CASE WHEN try_cast(trim(order_item_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS BIGINT) END
                              ORDER BY ingestion_ts DESC NULLS FIRST, id DESC) AS last_rank
    FROM confirmed),
copies AS (
    SELECT item_key, count(*) AS copies, count(DISTINCT load_batch_id) AS batches,
           max(CASE WHEN first_rank = 1 THEN load_batch_id END) AS first_batch_id,
           max(CASE WHEN last_rank = 1 THEN load_batch_id END) AS last_batch_id,
           count(DISTINCT ROW(type, days_for_shipping_real, days_for_shipment_scheduled, benefit_per_order, sales_per_customer, delivery_status, late_delivery_risk, category_id, category_name, customer_city, customer_country, customer_email, customer_fname, customer_id, customer_lname, customer_password, customer_segment, customer_state, customer_street, customer_zipcode, department_id, department_name, latitude, longitude, market, order_city, order_country, order_customer_id, order_date, order_id, order_item_cardprod_id, order_item_discount, order_item_discount_rate, order_item_id, order_item_product_price, order_item_profit_ratio, order_item_quantity, sales, order_item_total, order_profit_per_order, order_region, order_state, order_status, order_zipcode, product_card_id, product_category_id, product_description, product_image, product_name, product_price, product_status, shipping_date, shipping_mode)) > 1 AS differs
    FROM keyed WHERE item_key IS NOT NULL GROUP BY item_key)
SELECT item_key AS order_item_id, copies, batches, first_batch_id, last_batch_id, differs
FROM copies WHERE copies >= 2
