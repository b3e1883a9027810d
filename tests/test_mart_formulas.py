"""Mart formulas restated in DuckDB SQL over the warehouse tables Spark built.

Grouping, counting and joins must match exactly; rounded measures may differ
in the last stored digit, because DuckDB averages and divides in doubles while
the marts use exact decimals.
"""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from orderlake import entrypoints as q
from orderlake.plans import marts

WAREHOUSE = ["fct_orders", "fct_order_items", "fct_shipments", "dim_supplier", "dim_shipping_mode",
             "dim_geography", "dim_product", "dim_customer"]

MONTH = "make_date(CAST(order_date_key // 10000 AS INTEGER), CAST((order_date_key // 100) % 100 AS INTEGER), 1)"

SUPPLIER_SQL = f"""
WITH lines AS (
  SELECT i.supplier_id, i.order_id, {MONTH.replace('order_date_key', 'i.order_date_key')} AS report_month,
         i.order_item_total, i.order_item_profit, o.is_late_flag, o.delivery_delay_days, o.profit_margin_pct
  FROM fct_order_items i JOIN fct_orders o USING (order_id)),
per_order AS (
  SELECT supplier_id, report_month, order_id, sum(order_item_total) AS rev, sum(order_item_profit) AS prof,
         max(is_late_flag) AS late, max(delivery_delay_days) AS delay, max(profit_margin_pct) AS margin
  FROM lines GROUP BY ALL),
sup AS (
  SELECT supplier_id, report_month, count(*) AS total_orders, count(*) FILTER (WHERE late = 0) AS on_time_orders,
         count(*) FILTER (WHERE late = 1) AS late_orders, avg(delay) AS delay, sum(rev) AS rev, sum(prof) AS prof,
         avg(margin) AS margin
  FROM per_order GROUP BY ALL),
mx AS (SELECT report_month, max(total_orders) AS mx FROM sup GROUP BY ALL),
cur AS (SELECT supplier_id, arg_max(supplier_name, supplier_key) AS supplier_name,
               arg_max(supplier_market, supplier_key) AS supplier_market,
               arg_max(performance_tier, supplier_key) AS performance_tier
        FROM dim_supplier WHERE is_current = 1 GROUP BY supplier_id)
SELECT s.supplier_id, s.report_month, c.supplier_name, c.supplier_market, s.total_orders, s.on_time_orders,
       s.late_orders, round(s.on_time_orders / s.total_orders, 4) AS on_time_rate, round(s.delay, 2),
       round(s.rev, 2), round(s.prof, 2), round(s.margin, 4), round(s.total_orders / m.mx, 4),
       round(0.5 * s.on_time_orders / s.total_orders + 0.3 * s.margin + 0.2 * s.total_orders / m.mx, 2),
       c.performance_tier
FROM sup s JOIN mx m USING (report_month) LEFT JOIN cur c USING (supplier_id)
"""

ROUTE_SQL = f"""
WITH s AS (SELECT *, {MONTH} AS report_month FROM fct_shipments WHERE shipping_mode_key IS NOT NULL),
route AS (
  SELECT shipping_mode_key, geography_key, report_month, count(*) AS n,
         count(*) FILTER (WHERE is_late_flag = 0) AS on_time, count(*) FILTER (WHERE is_late_flag = 1) AS late,
         avg(delivery_delay_days) AS d, avg(days_for_shipping_real) AS a, avg(days_for_shipment_scheduled) AS sch
  FROM s GROUP BY ALL),
mode AS (
  SELECT shipping_mode_key, report_month,
         round(count(*) FILTER (WHERE is_late_flag = 0) / count(*), 4) AS mode_rate
  FROM s GROUP BY ALL)
SELECT m.shipping_mode_name, g.market, g.order_region, g.order_country, g.order_state, g.order_city,
       r.report_month, r.n, r.on_time, r.late, round(r.on_time / r.n, 4), round(r.d, 2), round(r.a, 2),
       round(r.sch, 2), round((r.on_time / r.n) / nullif(md.mode_rate, 0), 2)
FROM route r JOIN mode md USING (shipping_mode_key, report_month)
JOIN dim_shipping_mode m USING (shipping_mode_key) JOIN dim_geography g USING (geography_key)
"""

INVENTORY_SQL = f"""
WITH lines AS (
  SELECT i.*, {MONTH.replace('order_date_key', 'i.order_date_key')} AS report_month, p.category_id
  FROM fct_order_items i JOIN dim_product p USING (product_card_id) WHERE p.category_id IS NOT NULL),
prod AS (
  SELECT product_card_id, report_month, max(category_id) AS category_id, sum(order_item_quantity) AS units,
         sum(order_item_total) AS rev, sum(order_item_profit) AS prof, avg(order_item_product_price) AS price,
         avg(order_item_discount_rate) AS disc
  FROM lines GROUP BY ALL),
cat AS (SELECT category_id, report_month, sum(units) AS cu, count(*) AS cp FROM prod GROUP BY ALL)
SELECT p.product_card_id, p.report_month, p.category_id, d.category_name, d.department_id, d.department_name,
       p.units, round(p.rev, 2), round(p.prof, 2), round(p.price, 2), round(p.disc, 4),
       round(p.units * c.cp / nullif(c.cu, 0), 4),
       CASE WHEN p.units >= 0.20 * c.cu THEN 'fast' WHEN p.units >= 0.10 * c.cu THEN 'medium'
            WHEN p.units > 0 THEN 'slow' ELSE 'dead' END
FROM prod p JOIN cat c USING (category_id, report_month) JOIN dim_product d USING (product_card_id)
"""


CUSTOMER_SQL = f"""
WITH o AS (
  SELECT *, {MONTH} AS report_month,
         make_date(CAST(order_date_key // 10000 AS INTEGER), CAST((order_date_key // 100) % 100 AS INTEGER),
                   CAST(order_date_key % 100 AS INTEGER)) AS order_day
  FROM fct_orders),
m AS (
  SELECT customer_id, report_month, count(*) AS total_orders, sum(sales_amount) AS rev, sum(order_profit) AS prof,
         avg(sales_amount) AS aov, sum(is_late_flag) AS late, max(order_day) AS last_day
  FROM o GROUP BY ALL),
c AS (
  SELECT *, sum(total_orders) OVER w AS frequency_count, round(sum(rev) OVER w, 2) AS monetary_value,
         CAST(last_day(report_month) - last_day AS INTEGER) AS recency_days
  FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (
  SELECT *, 6 - ntile(5) OVER (PARTITION BY report_month ORDER BY recency_days NULLS FIRST, customer_id) AS r,
         ntile(5) OVER (PARTITION BY report_month ORDER BY frequency_count NULLS FIRST, customer_id) AS f,
         ntile(5) OVER (PARTITION BY report_month ORDER BY monetary_value NULLS FIRST, customer_id) AS mm
  FROM c),
seg AS (SELECT customer_id, arg_max(customer_segment, customer_key) AS customer_segment
        FROM dim_customer WHERE is_current = 1 GROUP BY customer_id)
SELECT q.customer_id, q.report_month, seg.customer_segment, q.total_orders, round(q.rev, 2), round(q.prof, 2),
       round(q.aov, 2), q.late, round(q.late / q.total_orders, 4), q.recency_days, q.frequency_count,
       q.monetary_value, q.r, q.f, q.mm, CAST(q.r AS VARCHAR) || CAST(q.f AS VARCHAR) || CAST(q.mm AS VARCHAR)
FROM q LEFT JOIN seg USING (customer_id)
"""

RISK_SQL = f"""
WITH lines AS (
  SELECT i.order_id, min(p.category_name) AS product_category, sum(i.order_item_quantity) AS qty
  FROM fct_order_items i LEFT JOIN dim_product p USING (product_card_id) GROUP BY i.order_id)
SELECT o.order_id, {MONTH.replace('order_date_key', 'o.order_date_key')} AS report_month, o.customer_id,
       o.order_date_key, o.days_for_shipment_scheduled, m.shipping_mode_name, o.order_region, c.customer_segment,
       l.product_category, l.qty, o.is_late_flag, o.delivery_delay_days, NULL, NULL, NULL, NULL
FROM fct_orders o
LEFT JOIN dim_shipping_mode m USING (shipping_mode_key)
LEFT JOIN dim_customer c USING (customer_key)
LEFT JOIN lines l USING (order_id)
"""


SUPPLIER_LITERAL_SQL = f"""
WITH cur AS (SELECT supplier_key, supplier_id, performance_tier FROM dim_supplier WHERE is_current = 1),
lines AS (
  SELECT i.supplier_key, {MONTH.replace('order_date_key', 'i.order_date_key')} AS report_month, i.order_id,
         i.order_item_total, i.order_item_profit, o.is_late_flag, o.delivery_delay_days, o.profit_margin_pct,
         c.supplier_id, c.performance_tier
  FROM fct_order_items i
  JOIN fct_orders o ON o.order_id = i.order_id AND o.order_date_key = i.order_date_key
  JOIN cur c ON c.supplier_key = i.supplier_key),
s AS (
  SELECT supplier_key, report_month, max(supplier_id) AS sid, max(performance_tier) AS tier,
         count(DISTINCT order_id) AS total, count(*) FILTER (WHERE is_late_flag = 0) AS on_time,
         count(*) FILTER (WHERE is_late_flag = 1) AS late, avg(delivery_delay_days) AS d,
         sum(order_item_total) AS rev, sum(order_item_profit) AS prof, avg(profit_margin_pct) AS m
  FROM lines GROUP BY ALL),
mx AS (SELECT report_month, max(total) AS mx FROM s GROUP BY ALL)
SELECT supplier_key, report_month, sid, total, on_time, late, round(on_time / total, 4), round(d, 2),
       round(rev, 2), round(prof, 2), round(m, 4), round(0.5 * on_time / total + 0.3 * m + 0.2 * total / mx, 2), tier
FROM s JOIN mx USING (report_month)
"""

CUSTOMER_LITERAL_SQL = f"""
WITH o AS (
  SELECT *, {MONTH} AS report_month,
         make_date(CAST(order_date_key // 10000 AS INTEGER), CAST((order_date_key // 100) % 100 AS INTEGER),
                   CAST(order_date_key % 100 AS INTEGER)) AS order_day
  FROM fct_orders),
m AS (SELECT customer_key, report_month, count(*) AS total_orders, max(order_day) AS last_order
      FROM o GROUP BY ALL),
life AS (SELECT customer_key, count(DISTINCT order_id) AS fc, round(sum(sales_amount), 2) AS mv,
                max(customer_id) AS cid FROM o GROUP BY customer_key),
j AS (SELECT m.*, l.fc, l.mv, l.cid, CAST(last_day(m.report_month) - m.last_order AS INTEGER) AS recency
      FROM m LEFT JOIN life l ON m.customer_key IS NOT DISTINCT FROM l.customer_key),
q AS (
  SELECT *,
         6 - ntile(5) OVER (PARTITION BY report_month ORDER BY recency NULLS FIRST, cid NULLS FIRST,
                            customer_key NULLS FIRST) AS r,
         ntile(5) OVER (PARTITION BY report_month ORDER BY fc NULLS FIRST, cid NULLS FIRST,
                        customer_key NULLS FIRST) AS f,
         ntile(5) OVER (PARTITION BY report_month ORDER BY mv NULLS FIRST, cid NULLS FIRST,
                        customer_key NULLS FIRST) AS mm
  FROM j)
SELECT customer_key, report_month, cid, total_orders, recency, fc, mv,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(mm AS VARCHAR)
FROM q
"""


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (Decimal, float)) or isinstance(b, (Decimal, float)):
        scale = max(-Decimal(str(a)).as_tuple().exponent, 0) if isinstance(a, Decimal) else 4
        return abs(float(a) - float(b)) <= 10 ** (-scale) + 1e-9
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


@pytest.fixture(scope="module")
def duck_warehouse(spark, data_root, tmp_path_factory):
    path = os.path.join(data_root, "sf0.01")
    wh = q.warehouse(spark, path)
    out = tmp_path_factory.mktemp("warehouse")
    con = duckdb.connect()
    for name in WAREHOUSE:
        wh.table(name).write.parquet(str(out / name))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out / name}/*.parquet')")
    return wh, con


@pytest.mark.parametrize("builder,sql,keys", [
    (marts.mart_supplier_performance, SUPPLIER_SQL, 2),
    (lambda w: marts.mart_route_efficiency(w).select(*marts.ROUTE_COLUMNS), ROUTE_SQL, 7),
    (marts.mart_inventory_velocity, INVENTORY_SQL, 2),
    (marts.mart_customer_segment_value, CUSTOMER_SQL, 2),
    (marts.mart_late_delivery_risk, RISK_SQL, 1),
    (marts.mart_supplier_performance_literal, SUPPLIER_LITERAL_SQL, 2),
    (marts.mart_customer_segment_value_literal, CUSTOMER_LITERAL_SQL, 2),
])
def test_mart_matches_formula(duck_warehouse, builder, sql, keys):
    wh, con = duck_warehouse
    got = {tuple(r[:keys]): r for r in builder(wh).collect()}
    expected = {tuple(r[:keys]): r for r in con.execute(sql).fetchall()}
    assert set(got) == set(expected)
    for k, row in got.items():
        other = expected[k]
        assert all(_close(a, b) for a, b in zip(row, other)), (k, row, other)


def test_scorecard_view_matches_formula(duck_warehouse, tmp_path):
    from orderlake.plans import views

    wh, con = duck_warehouse
    mart = marts.mart_supplier_performance(wh)
    mart.write.parquet(str(tmp_path / "mart"))
    con.execute(f"CREATE OR REPLACE VIEW mart AS SELECT * FROM read_parquet('{tmp_path / 'mart'}/*.parquet')")
    sql = """
    SELECT supplier_id, report_month, rank() OVER (PARTITION BY report_month ORDER BY composite_score DESC NULLS LAST),
           lag(composite_score) OVER (PARTITION BY supplier_id ORDER BY report_month) AS prev
    FROM mart"""
    expected = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(sql).fetchall()}
    got = {(r["supplier_id"], r["report_month"]): (r["tier_rank"], r["prev_score"], r["score_delta"], r["trend"],
                                                   r["composite_score"])
           for r in views.supplier_scorecard(mart).collect()}
    assert set(got) == set(expected)
    for k, (rank, prev, delta, trend, score) in got.items():
        assert (rank, prev) == expected[k]
        if prev is None:
            assert trend == "new" and delta == 0
        else:
            assert delta == score - prev
            assert trend == ("improving" if score > prev + Decimal("0.02") else
                             "declining" if score < prev - Decimal("0.02") else "stable")


def test_inventory_view_matches_formula(duck_warehouse, tmp_path):
    from orderlake.plans import views

    wh, con = duck_warehouse
    mart = marts.mart_inventory_velocity(wh)
    mart.write.parquet(str(tmp_path / "inv"))
    con.execute(f"CREATE OR REPLACE VIEW inv AS SELECT * FROM read_parquet('{tmp_path / 'inv'}/*.parquet')")
    sql = """
    SELECT product_card_id, report_month,
           round(total_profit / nullif(total_revenue, 0), 4),
           round(units_sold / nullif(sum(units_sold) OVER (PARTITION BY department_id, report_month), 0), 4),
           rank() OVER (PARTITION BY department_id, report_month ORDER BY total_revenue DESC NULLS LAST),
           rank() OVER (PARTITION BY category_id, report_month ORDER BY units_sold DESC NULLS LAST)
    FROM inv"""
    expected = {(r[0], r[1]): r[2:] for r in con.execute(sql).fetchall()}
    got = {(r["product_card_id"], r["report_month"]): (r["profit_margin_pct"], r["dept_unit_share_pct"],
                                                       r["revenue_rank_in_dept"], r["units_rank_in_category"])
           for r in views.inventory_velocity_view(mart).collect()}
    assert set(got) == set(expected)
    for k, row in got.items():
        assert all(_close(a, b) for a, b in zip(row, expected[k])), (k, row, expected[k])


SUPPLIER_STAGING_SQL = """
WITH confirmed AS (
  SELECT * FROM order_lines_raw WHERE load_batch_id IN (SELECT batch_id FROM load_ledger WHERE status = 'SUCCESS')),
typed AS (
  SELECT id, load_batch_id, ingestion_ts, department_name, market,
         try_cast(try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS BIGINT) AS item,
         try_cast(trim(order_item_id) AS DECIMAL(38,18)) AS item_w,
         try_cast(trim(department_id) AS DECIMAL(38,18)) AS dept_w,
         try_cast(trim(order_id) AS DECIMAL(38,18)) AS order_w,
         try_cast(trim(late_delivery_risk) AS DECIMAL(38,18)) AS late_w,
         try_cast(try_cast(trim(order_profit_per_order) AS DECIMAL(38,18)) AS DECIMAL(12,2)) AS profit,
         try_cast(try_cast(trim(sales) AS DECIMAL(38,18)) AS DECIMAL(12,2)) AS sales
  FROM confirmed),
lines AS (
  SELECT *, CASE WHEN dept_w = floor(dept_w) THEN CAST(dept_w AS BIGINT) END AS dept,
         CASE WHEN order_w = floor(order_w) THEN CAST(order_w AS BIGINT) END AS order_id,
         CASE WHEN late_w = floor(late_w) THEN CAST(late_w AS INTEGER) END AS late,
         row_number() OVER (PARTITION BY load_batch_id, CASE WHEN item_w = floor(item_w) THEN item END
                            ORDER BY ingestion_ts DESC NULLS FIRST, id DESC) AS rn
  FROM typed),
agg AS (
  SELECT load_batch_id, dept, max(department_name) AS name, max(market) AS mkt, count(DISTINCT order_id) AS total,
         count(DISTINCT CASE WHEN late = 1 THEN order_id END) AS late_orders,
         coalesce(avg(CASE WHEN sales <> 0 THEN CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) END), 0) AS margin
  FROM lines WHERE rn = 1 AND dept IS NOT NULL GROUP BY load_batch_id, dept),
scored AS (
  SELECT *, 1 - late_orders / greatest(total, 1) AS rate,
         coalesce(total / nullif(max(total) OVER (PARTITION BY load_batch_id), 0), 0) AS vol
  FROM agg)
SELECT load_batch_id, dept, name, mkt, total, round(rate, 4), round(margin, 4),
       round(0.5 * rate + 0.3 * margin + 0.2 * vol, 2),
       CASE WHEN round(0.5 * rate + 0.3 * margin + 0.2 * vol, 4) >= 0.80 THEN 'platinum'
            WHEN round(0.5 * rate + 0.3 * margin + 0.2 * vol, 4) >= 0.65 THEN 'gold'
            WHEN round(0.5 * rate + 0.3 * margin + 0.2 * vol, 4) >= 0.50 THEN 'silver' ELSE 'bronze' END
FROM scored
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_supplier_staging_matches_formula(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for name in ("order_lines_raw", "load_ledger"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    expected = {(r[0], r[1]): r for r in con.execute(SUPPLIER_STAGING_SQL).fetchall()}
    got = {(r["load_batch_id"], r["supplier_id"]): r for r in q.stage_suppliers(spark, path).collect()}
    assert set(got) == set(expected)
    for k, row in got.items():
        other = expected[k]
        fields = (row["supplier_name"], row["supplier_market"], row["total_orders"], row["on_time_rate"],
                  row["avg_profit_margin"], row["composite_score"], row["performance_tier"])
        assert all(_close(a, b) for a, b in zip(fields, other[2:])), (k, fields, other)
