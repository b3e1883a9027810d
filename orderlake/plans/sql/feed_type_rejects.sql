-- Per confirmed batch and typed field: values present and values that typing turns into NULL.
WITH confirmed AS (SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS'))
  SELECT load_batch_id, 'order_id' AS column_name, count(order_id) AS values_present,
         count(*) FILTER (WHERE order_id IS NOT NULL AND (CASE WHEN try_cast(trim(order_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_customer_id' AS column_name, count(order_customer_id) AS values_present,
         count(*) FILTER (WHERE order_customer_id IS NOT NULL AND (CASE WHEN try_cast(trim(order_customer_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_customer_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_customer_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'customer_id' AS column_name, count(customer_id) AS values_present,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND (CASE WHEN try_cast(trim(customer_id) AS DECIMAL(38,18)) = floor(try_cast(trim(customer_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(customer_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_id' AS column_name, count(order_item_id) AS values_present,
         count(*) FILTER (WHERE order_item_id IS NOT NULL AND (CASE WHEN try_cast(trim(order_item_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_cardprod_id' AS column_name, count(order_item_cardprod_id) AS values_present,
         count(*) FILTER (WHERE order_item_cardprod_id IS NOT NULL AND (CASE WHEN try_cast(trim(order_item_cardprod_id) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_cardprod_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_cardprod_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'product_card_id' AS column_name, count(product_card_id) AS values_present,
         count(*) FILTER (WHERE product_card_id IS NOT NULL AND (CASE WHEN try_cast(trim(product_card_id) AS DECIMAL(38,18)) = floor(try_cast(trim(product_card_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(product_card_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'category_id' AS column_name, count(category_id) AS values_present,
         count(*) FILTER (WHERE category_id IS NOT NULL AND (CASE WHEN try_cast(trim(category_id) AS DECIMAL(38,18)) = floor(try_cast(trim(category_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(category_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'product_category_id' AS column_name, count(product_category_id) AS values_present,
         count(*) FILTER (WHERE product_category_id IS NOT NULL AND (CASE WHEN try_cast(trim(product_category_id) AS DECIMAL(38,18)) = floor(try_cast(trim(product_category_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(product_category_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'department_id' AS column_name, count(department_id) AS values_present,
         count(*) FILTER (WHERE department_id IS NOT NULL AND (CASE WHEN try_cast(trim(department_id) AS DECIMAL(38,18)) = floor(try_cast(trim(department_id) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(department_id) AS DECIMAL(38,18)) AS BIGINT) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_quantity' AS column_name, count(order_item_quantity) AS values_present,
         count(*) FILTER (WHERE order_item_quantity IS NOT NULL AND (CASE WHEN try_cast(trim(order_item_quantity) AS DECIMAL(38,18)) = floor(try_cast(trim(order_item_quantity) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(order_item_quantity) AS DECIMAL(38,18)) AS INTEGER) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'days_for_shipping_real' AS column_name, count(days_for_shipping_real) AS values_present,
         count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL AND (CASE WHEN try_cast(trim(days_for_shipping_real) AS DECIMAL(38,18)) = floor(try_cast(trim(days_for_shipping_real) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(days_for_shipping_real) AS DECIMAL(38,18)) AS INTEGER) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'days_for_shipment_scheduled' AS column_name, count(days_for_shipment_scheduled) AS values_present,
         count(*) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL AND (CASE WHEN try_cast(trim(days_for_shipment_scheduled) AS DECIMAL(38,18)) = floor(try_cast(trim(days_for_shipment_scheduled) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(days_for_shipment_scheduled) AS DECIMAL(38,18)) AS INTEGER) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'late_delivery_risk' AS column_name, count(late_delivery_risk) AS values_present,
         count(*) FILTER (WHERE late_delivery_risk IS NOT NULL AND (CASE WHEN try_cast(trim(late_delivery_risk) AS DECIMAL(38,18)) = floor(try_cast(trim(late_delivery_risk) AS DECIMAL(38,18))) THEN try_cast(try_cast(trim(late_delivery_risk) AS DECIMAL(38,18)) AS INTEGER) END) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'sales' AS column_name, count(sales) AS values_present,
         count(*) FILTER (WHERE sales IS NOT NULL AND (try_cast(try_cast(trim(sales) AS DECIMAL(38,18)) AS DECIMAL(12,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_total' AS column_name, count(order_item_total) AS values_present,
         count(*) FILTER (WHERE order_item_total IS NOT NULL AND (try_cast(try_cast(trim(order_item_total) AS DECIMAL(38,18)) AS DECIMAL(12,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'sales_per_customer' AS column_name, count(sales_per_customer) AS values_present,
         count(*) FILTER (WHERE sales_per_customer IS NOT NULL AND (try_cast(try_cast(trim(sales_per_customer) AS DECIMAL(38,18)) AS DECIMAL(12,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'benefit_per_order' AS column_name, count(benefit_per_order) AS values_present,
         count(*) FILTER (WHERE benefit_per_order IS NOT NULL AND (try_cast(try_cast(trim(benefit_per_order) AS DECIMAL(38,18)) AS DECIMAL(12,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_profit_per_order' AS column_name, count(order_profit_per_order) AS values_present,
         count(*) FILTER (WHERE order_profit_per_order IS NOT NULL AND (try_cast(try_cast(trim(order_profit_per_order) AS DECIMAL(38,18)) AS DECIMAL(12,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_discount' AS column_name, count(order_item_discount) AS values_present,
         count(*) FILTER (WHERE order_item_discount IS NOT NULL AND (try_cast(try_cast(trim(order_item_discount) AS DECIMAL(38,18)) AS DECIMAL(10,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_discount_rate' AS column_name, count(order_item_discount_rate) AS values_present,
         count(*) FILTER (WHERE order_item_discount_rate IS NOT NULL AND (try_cast(try_cast(trim(order_item_discount_rate) AS DECIMAL(38,18)) AS DECIMAL(8,4))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_product_price' AS column_name, count(order_item_product_price) AS values_present,
         count(*) FILTER (WHERE order_item_product_price IS NOT NULL AND (try_cast(try_cast(trim(order_item_product_price) AS DECIMAL(38,18)) AS DECIMAL(10,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_item_profit_ratio' AS column_name, count(order_item_profit_ratio) AS values_present,
         count(*) FILTER (WHERE order_item_profit_ratio IS NOT NULL AND (try_cast(try_cast(trim(order_item_profit_ratio) AS DECIMAL(38,18)) AS DECIMAL(8,4))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'product_price' AS column_name, count(product_price) AS values_present,
         count(*) FILTER (WHERE product_price IS NOT NULL AND (try_cast(try_cast(trim(product_price) AS DECIMAL(38,18)) AS DECIMAL(10,2))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'latitude' AS column_name, count(latitude) AS values_present,
         count(*) FILTER (WHERE latitude IS NOT NULL AND (try_cast(try_cast(trim(latitude) AS DECIMAL(38,18)) AS DECIMAL(10,6))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'longitude' AS column_name, count(longitude) AS values_present,
         count(*) FILTER (WHERE longitude IS NOT NULL AND (try_cast(try_cast(trim(longitude) AS DECIMAL(38,18)) AS DECIMAL(10,6))) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'order_date' AS column_name, count(order_date) AS values_present,
         count(*) FILTER (WHERE order_date IS NOT NULL AND (try_strptime(order_date, '%m/%d/%Y %H:%M')) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
UNION ALL
  SELECT load_batch_id, 'shipping_date' AS column_name, count(shipping_date) AS values_present,
         count(*) FILTER (WHERE shipping_date IS NOT NULL AND (try_strptime(shipping_date, '%m/%d/%Y %H:%M')) IS NULL) AS values_rejected
  FROM confirmed GROUP BY load_batch_id
