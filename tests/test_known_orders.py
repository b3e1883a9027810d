"""Every step from landed lines to reports on a handful of made-up orders whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlake import entrypoints as q
from orderlake.plans.jobs import MartStore
from orderlake.plans.warehouse import StoredWarehouse
from orderlake.schemas import FEED_FIELDS, RAW_FIELDS

JANUARY, FEBRUARY = dt.date(2016, 1, 1), dt.date(2016, 2, 1)

USUAL = {
    "type": "DEBIT", "days_for_shipping_real": "5", "days_for_shipment_scheduled": "4", "delivery_status": "Late delivery", "late_delivery_risk": "1",
    "category_id": "9", "category_name": "Fishing", "customer_city": "Caguas", "customer_country": "Puerto Rico", "customer_fname": "Ann", "customer_lname": "Lee",
    "customer_id": "7", "order_customer_id": "7", "customer_segment": "Consumer", "customer_state": "PR", "customer_street": "1 Main", "customer_zipcode": "00725",
    "department_id": "3", "department_name": "Outdoors", "latitude": "18.5", "longitude": "-66.5", "market": "LATAM", "order_city": "São Paulo",
    "order_country": "Brasil", "order_state": "SP", "order_region": "South America", "order_date": "1/15/2016 10:30", "shipping_date": "1/20/2016 10:30",
    "order_status": "PENDING", "shipping_mode": "Standard Class", "sales": "20", "order_item_total": "18", "order_item_profit_ratio": "0.5",
    "order_profit_per_order": "4", "order_item_quantity": "2", "order_item_product_price": "10", "product_card_id": "50", "product_name": "Rod", "product_price": "10",
    "product_status": "0",
}


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    path = tmp_path_factory.mktemp("known-orders")
    lines = []

    def landed(batch, **fields):
        row = {**USUAL, **fields, "id": len(lines) + 1, "load_batch_id": batch, "source_file": f"{batch}.csv", "ingestion_ts": dt.datetime(2016, 2, 1)}
        lines.append(tuple(row.get(f) for f in RAW_FIELDS))

    landed("b1", order_id="100", order_item_id="1000")
    landed("b1", order_id="100", order_item_id="1001", product_card_id="51", product_name="Reel", department_id="4", department_name="Golf", order_item_total="30")
    landed("b1", order_id="101", order_item_id="1002", customer_id="8", order_customer_id="8", order_date="N/A", order_city="Paris", order_country="France", order_state="IDF")
    # Sent again with its final outcome; the customer has moved, and the place is spelt without accents.
    landed("b2", order_id="100", order_item_id="1000", order_status="COMPLETE", days_for_shipping_real="4", delivery_status="Shipping on time", customer_city="Ponce")
    landed("b2", order_id="102", order_item_id="1003", order_date="2/2/2016 8:00", shipping_date="2/3/2016 8:00", shipping_mode="same day ", days_for_shipping_real="0",
           days_for_shipment_scheduled="0", late_delivery_risk="0", order_city="SAO PAULO", customer_city="Ponce", order_item_quantity="6")
    # Part of a load that failed.
    landed("b0", order_id="103", order_item_id="1004")
    schema = ", ".join(f"{f} {'long' if f == 'id' else 'timestamp' if f == 'ingestion_ts' else 'string'}" for f in RAW_FIELDS)
    spark.createDataFrame(lines, schema).write.parquet(f"{path}/order_lines_raw.parquet")
    loads = [(1, "b1", "b1.csv", 3, dt.datetime(2016, 2, 1), "SUCCESS"), (2, "b2", "b2.csv", 2, dt.datetime(2016, 3, 1), "SUCCESS"), (3, "b0", "b0.csv", 1, dt.datetime(2016, 4, 1), "FAILED")]
    spark.createDataFrame(loads, "id long, batch_id string, source_file string, rows_loaded long, start_ts timestamp, status string").selectExpr(
        "id", "batch_id", "source_file", "rows_loaded", "start_ts", "start_ts AS end_ts", "start_ts AS created_at", "0 AS duration_seconds", "status",
        "CAST(NULL AS STRING) AS error_message").write.parquet(f"{path}/load_ledger.parquet")
    versions = spark.read.parquet(f"{small_dir}/customer_versions.parquet")
    versions.where("false").write.parquet(f"{path}/customer_versions.parquet")
    for table in ("shipping_modes", "quality_rules", "task_runs"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{path}/{table}.parquet")
    assert set(USUAL) <= set(FEED_FIELDS)
    return str(path)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_facts_get_the_keys_current_after_their_batch(spark, folder):
    # Customers 7 and 8 come with the first batch (keys 1 and 2); the second one gives customer 7 a new version (3).
    assert rows(q.replay_customer_history(spark, folder), "customer_key", "customer_id", "customer_city", "is_current") == [
        (1, 7, "Caguas", 0), (2, 8, "Caguas", 1), (3, 7, "Ponce", 1)]
    assert rows(q.load_dim_geography(spark, folder), "geography_key", "order_country", "order_city") == [(1, "Brasil", "São Paulo"), (2, "France", "Paris")]
    assert rows(q.load_dim_product(spark, folder), "product_key", "product_card_id", "product_name") == [(1, 50, "Rod"), (2, 51, "Reel")]
    modes = {r.shipping_mode_name: r.shipping_mode_key for r in q.seed_dim_shipping_mode(spark, folder).collect()}
    standard, same_day = modes["Standard Class"], modes["Same Day"]
    # Order 101 has no date and loads nowhere; order 100 keeps its first outcome.
    assert rows(q.load_fct_orders(spark, folder), "order_id", "customer_key", "geography_key", "shipping_mode_key", "order_date_key", "shipping_date_key",
                "order_status", "is_late_flag", "load_batch_id") == [
        (100, 1, 1, standard, 20160115, 20160120, "PENDING", 1, "b1"), (102, 3, 1, same_day, 20160202, 20160203, "PENDING", 0, "b2")]
    assert rows(q.load_fct_shipments(spark, folder), "order_id", "shipping_mode_key", "geography_key", "delivery_delay_days", "load_batch_id") == [
        (100, standard, 1, 1, "b1"), (102, same_day, 1, 0, "b2")]
    suppliers = {(r.supplier_id, r.effective_from): r.supplier_key for r in q.merge_dim_supplier(spark, folder).collect()}
    first, second = dt.date(2016, 2, 1), dt.date(2016, 3, 1)
    assert rows(q.load_fct_order_items(spark, folder), "order_item_id", "order_id", "product_key", "supplier_key", "order_item_total", "order_item_profit") == [
        (1000, 100, 1, suppliers[3, first], Decimal(18), Decimal(9)), (1001, 100, 2, suppliers[4, first], Decimal(30), Decimal(15)),
        (1003, 102, 1, suppliers[3, second], Decimal(18), Decimal(9))]


def test_stale_facts_and_reconciled_months(spark, folder):
    assert rows(q.stale_order_facts(spark, folder), "*") == [
        (100, "b1", "b2", "order_status,delivery_status,days_for_shipping_real,is_late_flag", "PENDING", "COMPLETE", 1, 0)]
    assert rows(q.reconcile_marts(spark, folder), "*") == [
        (JANUARY, 1, 1, 1, 1, 1, Decimal(48), Decimal(48), Decimal(48)), (FEBRUARY, 1, 1, 1, 1, 1, Decimal(18), Decimal(18), Decimal(18))]


def test_backfill_loads_the_newest_good_batch_only(spark, folder):
    counts = dict(rows(q.backfill_warehouse(spark, folder), "table_name", "rows"))
    assert len(counts) == 9
    assert {name: n for name, n in counts.items() if name != "dim_date"} == {
        "dim_shipping_mode": 4, "dim_geography": 1, "dim_product": 1, "dim_customer": 1, "dim_supplier": 1, "fct_orders": 2, "fct_order_items": 2, "fct_shipments": 2}


def test_versions_on_the_order_date(spark, folder):
    # Versions start with the batches' dates, which is after the first order.
    assert rows(q.as_of_customer_lookup(spark, folder), "order_id", "version_from", "customer_city") == [(100, None, None), (102, dt.date(2016, 2, 1), "Caguas")]


def test_live_risk_routes_and_headline_numbers(spark, folder):
    assert rows(q.late_delivery_risk_live(spark, folder), "order_id", "risk_band", "risk_driver", "days_overdue", "actual_is_late") == [
        (100, "High", "Consumer segment history", 1, 1), (102, "Low", "High quantity order", 0, 0)]
    assert rows(q.route_efficiency_view(spark, folder), "report_month", "shipping_mode_name", "total_orders", "late_orders", "late_delivery_rate", "avg_profit_per_order",
                "delay_band", "late_rate_rank", "routes_in_month") == [
        (JANUARY, "Standard Class", 1, 1, Decimal(1), Decimal(4), "On-Time", 1, 1), (FEBRUARY, "Same Day", 1, 0, Decimal(0), Decimal(4), "On-Time", 1, 1)]
    kpis = q.executive_kpis(spark, folder).first()
    # Two suppliers in January at 0 and one in February at 1; every margin is 4 / 20.
    assert (round(kpis.avg_on_time_rate, 6), round(kpis.avg_profit_margin, 6), kpis.active_suppliers, kpis.high_risk_orders) == (round(1 / 3, 6), 0.2, 2, 1)
    assert rows(q.late_rate_trend(spark, folder), "*")[0][0] == JANUARY
    assert rows(q.mart_late_delivery_risk_literal(spark, folder), "order_id", "shipping_mode", "product_category", "order_item_quantity") == [
        (100, "Late delivery", "Fishing", 4), (102, "Late delivery", "Fishing", 6)]


def test_literal_suppliers(spark, folder):
    # Mean order profit in currency serves as the margin, so 0.5 x rate + 0.3 x 4 + 0.2 x volume leaves the tiers.
    got = rows(q.stage_suppliers_literal(spark, folder).where("load_batch_id = 'b1'"), "supplier_id", "total_orders", "on_time_rate", "avg_profit_margin", "composite_score", "performance_tier")
    assert got == [(3, 2, Decimal(0), Decimal(4), Decimal("1.40"), "nan"), (4, 1, Decimal(0), Decimal(4), Decimal("1.30"), "nan")]


def test_unconfirmed_batches_cannot_be_staged(spark, folder):
    assert {r.load_batch_id for r in q.stage_batches(spark, folder, ["b1"]).collect()} == {"b1"}
    for batch in ("b0", "other"):
        with pytest.raises(ValueError):
            q.stage_batches(spark, folder, [batch])


def test_landing_run_reports_each_file(spark, folder, tmp_path):
    # Made-up files: a good one with an over-long record, one that never closes a quote, and one already loaded.
    files = [("new.csv", b"Order Id,Order Item Id\n1,2\n3,4,5\n"), ("open.csv", b'Order Id\n"1\n'), ("b1.csv", b"Order Id\n1\n")]
    spark.createDataFrame(files, "file_name string, content binary").selectExpr("file_name", "content", "length(content) AS size_bytes", "current_timestamp() AS arrived_at").write.parquet(
        f"{folder}/landing_files.parquet")
    out = str(tmp_path / "landing")
    assert rows(q.landing_run(spark, folder, out_dir=out), "*") == [("b1.csv", "skipped", 0, 0), ("new.csv", "loaded", 1, 1), ("open.csv", "failed", 0, 0)]
    # The second run tries only the broken file again.
    assert rows(q.landing_run(spark, folder, out_dir=out), "*") == [("b1.csv", "skipped", 0, 0), ("new.csv", "skipped", 0, 0), ("open.csv", "failed", 0, 0)]


def test_corrections_take_the_newest_outcome(spark, folder, tmp_path):
    columns = ["report_month", "orders", "corrected_orders", "corrected_shipments", "late_before", "late_after"]
    out = str(tmp_path)
    assert rows(q.correct_stale_facts(spark, folder, out), *columns) == [(JANUARY, 1, 1, 1, 1, 0), (FEBRUARY, 1, 0, 0, 0, 0)]
    stored = StoredWarehouse(spark, f"{out}/warehouse")
    assert rows(stored.fct_orders, "order_id", "order_status", "is_late_flag", "order_date_key", "load_batch_id") == [
        (100, "COMPLETE", 0, 20160115, "b1"), (102, "PENDING", 0, 20160202, "b2")]
    assert rows(stored.fct_shipments, "order_id", "delivery_status", "delivery_delay_days") == [(100, "Shipping on time", 0), (102, "Late delivery", 0)]
    assert stored.fct_order_items.count() == 3
    assert rows(MartStore(spark, f"{out}/marts").read("mart_late_delivery_risk"), "order_id", "actual_is_late") == [(100, 0)]
    # A second run finds nothing left to correct.
    assert rows(q.correct_stale_facts(spark, folder, out), *columns) == [(JANUARY, 1, 0, 0, 0, 0), (FEBRUARY, 1, 0, 0, 0, 0)]
    steps = spark.read.parquet(f"{out}/task_runs").where("task_id = 'correct_facts'")
    assert rows(steps, "rows_read", "rows_written") == [(4, 0), (4, 2)]
