-- One row per calendar day from 2010-01-01 to 2030-12-31, widened to every staged order and shipping date.
WITH staged AS (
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
bounds AS (
    SELECT least(coalesce(min(d), DATE '2010-01-01'), DATE '2010-01-01') AS lo,
           greatest(coalesce(max(d), DATE '2030-12-31'), DATE '2030-12-31') AS hi
    FROM (SELECT CAST(order_date AS DATE) AS d FROM staged UNION ALL SELECT CAST(shipping_date AS DATE) FROM staged)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM bounds)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key, full_date,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
       CAST(day(full_date) AS INTEGER) AS day_of_month, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(month(full_date) AS INTEGER) AS month_num,
       monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter_num,
       CAST(year(full_date) AS INTEGER) AS year_num, CAST(quarter(full_date) AS INTEGER) AS fiscal_quarter,
       CAST(year(full_date) AS INTEGER) AS fiscal_year,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend, 0 AS is_holiday
FROM days
