"""Runnable jobs and queries over a data folder, each ``(spark, data_dir, **options) -> DataFrame``.

A data folder holds the input tables as ``<name>.parquet``: ``order_lines_raw``,
``load_ledger``, ``landing_files``, ``shipping_modes``, ``quality_rules``,
``customer_versions`` and ``task_runs``. Shared layers (staged batches,
warehouse, trained model) are built once per session and folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import (
    audit, demand, dimension_checks, late_risk_model, marts, quality, reconciliation, reports, staging, views)
from orderlake.plans.layers import FeedLayers, feed_layers
from orderlake.plans.warehouse import Warehouse
from orderlake.session import folder_stamp, is_directory, materialize, shared_dir
from orderlake.sources import landing, ledger
from orderlake.sources.tables import read_table
from orderlake.streaming.landing_stream import LandingStream

_CACHE: dict[tuple, object] = {}


def _cached(spark: SparkSession, key: tuple, build):
    """What ``build`` gave for this key, whose last part is the data folder, unless the folder's tables have changed."""
    full = (spark.sparkContext.applicationId, *key, folder_stamp(spark, key[-1]))
    if full not in _CACHE:
        _CACHE[full] = build()
    return _CACHE[full]


def _layers(spark: SparkSession, data_dir: str) -> FeedLayers:
    return feed_layers(spark, data_dir)


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Warehouse after every confirmed batch, in ledger order."""
    return _cached(spark, ("warehouse", data_dir), lambda: Warehouse(_layers(spark, data_dir)))


def _latest_batch(layers: FeedLayers) -> str:
    return layers.batches.orderBy(F.col("batch_seq").desc()).first()["batch_id"]


def _confirmed_batch(layers: FeedLayers, batch_id: str) -> None:
    if layers.batches.where(F.col("batch_id") == batch_id).limit(1).count() == 0:
        raise ValueError(f"batch {batch_id!r} is not a confirmed batch")


# --- ledger and landing -------------------------------------------------------------------

def confirmed_raw_lines(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Landed lines of ledger-confirmed batches, unchanged (optionally one batch)."""
    return ledger.read_confirmed_raw_lines(spark, data_dir, batch_id)


def latest_good_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, the newest successfully loaded batch."""
    return ledger.latest_good_batch(read_table(spark, data_dir, "load_ledger"))


def pending_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that still need loading, with their attempt history."""
    return ledger.pending_feed_files(read_table(spark, data_dir, "landing_files"),
                                     read_table(spark, data_dir, "load_ledger"))


def load_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attempts per source file: successes, failures, last state."""
    return ledger.load_ledger_summary(read_table(spark, data_dir, "load_ledger"))


def land_feed_files(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Records that landing the waiting CSV files adds to the raw table."""
    files = read_table(spark, data_dir, "landing_files")
    led = read_table(spark, data_dir, "load_ledger")
    todo = landing.files_to_land(files, led, force)
    return landing.landed_records(landing.parse_files(todo)).select(
        "source_file", F.col("row_number").cast("long"), *landing.FEED_FIELDS)


def landing_run(spark: SparkSession, data_dir: str, force: bool = False, out_dir: str | None = None) -> DataFrame:
    """Land every waiting feed file, storing lines, ledger and quarantine, and report each file's outcome."""
    from orderlake.plans.jobs import DailyRun

    job = DailyRun(spark, data_dir, out_dir or _job_dir(spark, "landing"))
    files = read_table(spark, data_dir, "landing_files")
    job.log.step("load_raw", lambda: job.land(files, force))
    job.finish()
    if job.log.failed:
        raise RuntimeError(job.log.rows[0][-2])
    return landing.file_outcomes(files, job.out, job.run)


def stream_land_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the landing table as a file stream (restartable), then return every landed record."""
    target = out_dir or f"{shared_dir(spark)}/landing-stream-{hashlib.md5(data_dir.encode()).hexdigest()[:10]}-" \
                        f"{dt.datetime.now().strftime('%H%M%S%f')}"
    table = f"{data_dir.rstrip('/')}/landing_files.parquet"
    # The landing table is one Parquet file or a folder of part files.
    source, glob = (table, "*.parquet") if is_directory(spark, table) else (data_dir, "landing_files.parquet")
    stream = LandingStream(spark, source, read_table(spark, data_dir, "load_ledger"), target, glob=glob)
    stream.run_available()
    return stream.landed()


# --- staging -------------------------------------------------------------------------------

def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders: one per batch and order id from its first line, with delay, late flag and margin."""
    return _layers(spark, data_dir).stg_orders


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order lines: the latest copy of each line per batch, typed, with line profit."""
    return _layers(spark, data_dir).stg_order_items


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: each customer's latest attributes per batch with a change fingerprint."""
    return _layers(spark, data_dir).stg_customers


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products: each product's latest catalogue attributes per batch."""
    return _layers(spark, data_dir).stg_products


def stage_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged suppliers: departments scored per batch on on-time rate, margin and volume, with a tier."""
    return _layers(spark, data_dir).stg_suppliers


def stage_suppliers_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier staging with the earlier formulas, kept for parity with earlier reports."""
    return staging.stage_suppliers_literal(_layers(spark, data_dir).typed)


def stage_batches(spark: SparkSession, data_dir: str, batches: list[str] | None = None) -> DataFrame:
    """Rows per staged batch and table (the staging job's report)."""
    layers = _layers(spark, data_dir)
    ids = layers.batch_ids()
    if batches is not None:
        for b in batches:
            if layers.lines.where(F.col("load_batch_id") == b).isEmpty():
                raise ValueError(f"batch {b!r} is not confirmed or has no landed rows")
        ids = ids.where(F.col("load_batch_id").isin(batches))
    return staging.staged_counts(layers.staged(), ids)


def feed_type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and typed field: values present and values lost to typing."""
    return staging.feed_type_rejects(_layers(spark, data_dir).lines)


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines landed more than once, with the batches holding them and whether copies differ."""
    return staging.duplicate_feed_lines(_layers(spark, data_dir).lines)


def late_arrival_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report months each batch touches, flagging months no earlier batch had."""
    layers = _layers(spark, data_dir)
    return staging.late_arrival_months(layers.stg_orders, layers.batches)


# --- quality -------------------------------------------------------------------------------

def _checked_tables(layers: FeedLayers) -> dict[str, DataFrame]:
    return {"stg_orders": layers.stg_orders, "stg_order_items": layers.stg_order_items, "stg_customers": layers.stg_customers}


def _rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        layers = _layers(spark, data_dir)
        rules = quality.load_rules(layers.table("quality_rules"))
        return materialize(quality.evaluate_rules(rules, _checked_tables(layers), layers.batch_ids()))
    return _cached(spark, ("rules", data_dir), build)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result of every data-quality rule on every confirmed batch."""
    return _rule_results(spark, data_dir)


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines behind every failed rule, with the text as it was sent, for the sender to correct."""
    layers = _layers(spark, data_dir)
    tables = _checked_tables(layers)
    origins = {name: staging.with_origin(name, table, layers.lines) for name, table in tables.items()}
    return quality.violations(quality.load_rules(layers.table("quality_rules")), _rule_results(spark, data_dir), tables, origins)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rules passed and failed, failures by severity, share passed."""
    return quality.quality_summary(_rule_results(spark, data_dir), _layers(spark, data_dir).batch_ids())


def publishable_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality gate: which batches may reach the warehouse and marts."""
    return quality.publishable_batches(quality_summary(spark, data_dir))


# --- warehouse -----------------------------------------------------------------------------

def build_dim_date(spark: SparkSession, data_dir: str, start_date: dt.date | None = None,
                   end_date: dt.date | None = None) -> DataFrame:
    """The calendar dimension over the reporting range widened to every order and shipping date."""
    from orderlake.plans.warehouse import CALENDAR_END, CALENDAR_START, build_dim_date as build

    return build(_layers(spark, data_dir).stg_orders, start_date or CALENDAR_START, end_date or CALENDAR_END)


def seed_dim_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipping-mode dimension with stable keys."""
    return warehouse(spark, data_dir).dim_shipping_mode


def load_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination places (case-, accent- and trailing-space-insensitive) with mean coordinates."""
    return warehouse(spark, data_dir).dim_geography


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 1 product dimension after every confirmed batch."""
    return warehouse(spark, data_dir).dim_product


def classify_customer_changes(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """New / changed / unchanged per staged customer of a batch (default: the latest confirmed batch)."""
    from orderlake.operators.scd2 import classify_changes

    layers = _layers(spark, data_dir)
    batch_id = batch_id or _latest_batch(layers)
    _confirmed_batch(layers, batch_id)
    staged = layers.stg_customers.where((F.col("load_batch_id") == batch_id) & F.col("customer_id").isNotNull())
    out = classify_changes(staged, layers.table("customer_versions"), "customer_id", "customer_key")
    return out.select("customer_id", "change", "current_key")


def merge_dim_customer(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                       effective_date: dt.date | None = None) -> DataFrame:
    """Next snapshot of the customer dimension after merging one batch (default: the latest)."""
    layers = _layers(spark, data_dir)
    batch_id = batch_id or _latest_batch(layers)
    _confirmed_batch(layers, batch_id)
    ids = spark.createDataFrame([(batch_id,)], "load_batch_id string")
    return Warehouse(layers, ids, effective_date).dim_customer


def replay_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned customer dimension after merging every confirmed batch in ledger order."""
    return warehouse(spark, data_dir).dim_customer


def merge_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned supplier dimension built from every batch's supplier scores."""
    return warehouse(spark, data_dir).dim_supplier


def customer_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose version history breaks the dimension's rules."""
    return dimension_checks.customer_dimension_integrity(read_table(spark, data_dir, "customer_versions"))


def as_of_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the customer version in effect on its order date."""
    wh = warehouse(spark, data_dir)
    return dimension_checks.as_of_customer_lookup(wh.orders, wh.dim_customer)


def load_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact: first loadable row of each order, with dimension keys."""
    return warehouse(spark, data_dir).fct_orders


def load_fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line fact: first loadable row of each line, with product and supplier keys."""
    return warehouse(spark, data_dir).fct_order_items


def load_fct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipment fact: one per order with geography, mode and delivery outcome."""
    return warehouse(spark, data_dir).fct_shipments


def dimension_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batch did to the versioned customer and supplier dimensions."""
    return warehouse(spark, data_dir).dimension_merge_counts()


def stale_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts that a later batch has overtaken with another status or delivery outcome."""
    return reconciliation.stale_order_facts(warehouse(spark, data_dir))


def correct_stale_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct stored facts by re-sent orders and rebuild the marts of their months; late orders before and after, by month."""
    from orderlake.plans.jobs import correct_facts_job

    return correct_facts_job(out_dir or _job_dir(spark, "corrections"), warehouse(spark, data_dir))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, shipments and revenue according to the facts and to each mart."""
    return reconciliation.reconcile_marts(warehouse(spark, data_dir), {
        "mart_route_efficiency": mart_route_efficiency(spark, data_dir),
        **{name: _mart(spark, data_dir, name) for name in marts.MART_NAMES if name != "mart_route_efficiency"}})


def fact_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and fact table: staged rows written, already loaded, or rejected by reason."""
    return warehouse(spark, data_dir).fact_load_rejects()


def publishable_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Warehouse over the batches the quality gate lets through."""
    def build():
        ok = publishable_batches(spark, data_dir).where("publish").select(F.col("batch_id").alias("load_batch_id"))
        # The gate's verdict is one row per batch; when it passes every confirmed
        # batch the gated warehouse is the full one, already built.
        blocked = publishable_batches(spark, data_dir).where(~F.col("publish")).limit(1).count()
        if blocked == 0:
            return warehouse(spark, data_dir)
        return Warehouse(_layers(spark, data_dir), ok)
    return _cached(spark, ("publishable", data_dir), build)


def load_warehouse(spark: SparkSession, data_dir: str, batches: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Rows per warehouse table after loading the publishable (or the given) batches."""
    if batches is None:
        return _stored_counts(publishable_warehouse(spark, data_dir), out_dir)
    ids = spark.createDataFrame([(b,) for b in batches], "load_batch_id string")
    return _stored_counts(Warehouse(_layers(spark, data_dir), ids), out_dir)


def _stored_counts(wh: Warehouse, out_dir: str | None) -> DataFrame:
    """Store a warehouse under ``out_dir`` (default: a fresh folder in the shared folder) and count the stored tables' rows."""
    from orderlake.plans.jobs import load_warehouse_job

    log = load_warehouse_job(wh, out_dir or _job_dir(wh.spark, "warehouse"))
    failed = log.where("status = 'failed'").first()
    if failed:
        raise RuntimeError(failed["error_message"])
    return log.where("task_id <> 'load_warehouse'").select(F.expr("substring(task_id, 6)").alias("table_name"), F.col("rows_written").alias("rows"))


def backfill_warehouse(spark: SparkSession, data_dir: str, start_date: dt.date | None = None,
                       end_date: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Reload from the newest good batch, dating dimension changes at the range end."""
    layers = _layers(spark, data_dir)
    start_date, end_date = _default_range(layers, start_date, end_date)
    newest = ledger.newest_success_batch(layers.ledger).select(F.col("batch_id").alias("load_batch_id"))
    return _stored_counts(Warehouse(layers, newest, effective_date=end_date), out_dir)


def _default_range(layers: FeedLayers, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    if start is None or end is None:
        bounds = layers.stg_orders.agg(F.min(F.to_date("order_date")).alias("lo"),
                                       F.max(F.to_date("order_date")).alias("hi")).first()
        start = start or bounds["lo"]
        end = end or bounds["hi"]
    if start > end:
        raise ValueError(f"range is reversed: {start} > {end}")
    return start, end


# --- marts ---------------------------------------------------------------------------------

def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    def build():
        wh = warehouse(spark, data_dir)
        if name == "mart_route_efficiency_keys":
            return materialize(marts.mart_route_efficiency(wh))
        return materialize(marts.build_mart(wh, name))
    return _cached(spark, ("mart", name, data_dir), build)


def mart_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supplier performance mart over all months with fact orders."""
    return _mart(spark, data_dir, "mart_supplier_performance")


def mart_route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly route efficiency mart per mode and destination."""
    return _mart(spark, data_dir, "mart_route_efficiency_keys").select(*marts.ROUTE_COLUMNS)


def mart_customer_segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customer value mart with RFM quintile scores."""
    return _mart(spark, data_dir, "mart_customer_segment_value")


def mart_inventory_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly product velocity mart with category turnover and tier."""
    return _mart(spark, data_dir, "mart_inventory_velocity")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit sales expected per product for the coming month, and what the same method expected for past months."""
    return demand.demand_forecast(mart_inventory_velocity(spark, data_dir))


def mart_late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order late-delivery features and outcome (predictions empty until scored)."""
    return _mart(spark, data_dir, "mart_late_delivery_risk")


def mart_supplier_performance_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier mart with the earlier formulas, kept for parity with earlier reports."""
    return marts.mart_supplier_performance_literal(warehouse(spark, data_dir))


def mart_customer_segment_value_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM mart per customer version with lifetime totals, kept for parity."""
    return marts.mart_customer_segment_value_literal(warehouse(spark, data_dir))


def mart_late_delivery_risk_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-mart features as earlier reports filled them (mode column = delivery status)."""
    return marts.mart_late_delivery_risk_literal(warehouse(spark, data_dir))


def backfill_marts(spark: SparkSession, data_dir: str, start_date: dt.date | None = None,
                   end_date: dt.date | None = None) -> DataFrame:
    """Rows per mart and month of the range after rebuilding those months."""
    from orderlake.plans.jobs import MartStore, backfill_marts_job

    wh = warehouse(spark, data_dir)
    start_date, end_date = _default_range(wh.layers, start_date, end_date)
    store = f"{shared_dir(spark)}/marts-{hashlib.md5(data_dir.encode()).hexdigest()[:10]}"
    failed = backfill_marts_job(spark, data_dir, store, start_date, end_date, wh).where("status <> 'success'").collect()
    if failed:
        raise RuntimeError(f"{failed[0]['task_id']} was not rebuilt: {failed[0]['error_message']}")
    months = marts.months_in_range(start_date, end_date)
    counts = None
    for name in marts.MART_NAMES:
        stored = MartStore(spark, f"{store}/marts").read(name)
        c = stored.where(F.col("report_month").isin(months)).groupBy("report_month").agg(
            F.count(F.lit(1)).alias("rows")).withColumn("mart_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    grid = spark.createDataFrame([(n, m) for n in marts.MART_NAMES for m in months],
                                 "mart_name string, report_month date")
    return grid.join(counts, ["mart_name", "report_month"], "left").select(
        "mart_name", "report_month", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


# --- views ---------------------------------------------------------------------------------

def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked monthly supplier scorecard with colour, previous score, change and trend."""
    return _cached(spark, ("scorecard", data_dir), lambda: materialize(
        views.supplier_scorecard(mart_supplier_performance(spark, data_dir))))


def route_efficiency_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled monthly routes with late rate, its rank and profit per order."""
    return _cached(spark, ("routes", data_dir), lambda: materialize(views.route_efficiency_view(
        warehouse(spark, data_dir), _mart(spark, data_dir, "mart_route_efficiency_keys"))))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named RFM segment, priority and lifetime-value band per customer-month."""
    return views.customer_rfm_segments(mart_customer_segment_value(spark, data_dir))


def inventory_velocity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product velocity with margin, share of department units, ranks and colour."""
    return views.inventory_velocity_view(mart_inventory_velocity(spark, data_dir))


def late_delivery_risk_live(spark: SparkSession, data_dir: str, scored: bool = False) -> DataFrame:
    """Operational risk list: band, driver, colour and days overdue per order.

    With ``scored``, bands and drivers follow the model's stored scores, else the rules.
    """
    if scored:
        return views.late_delivery_risk_live(_stored_scores(spark, data_dir))
    return _cached(spark, ("live", data_dir), lambda: materialize(
        views.late_delivery_risk_live(mart_late_delivery_risk(spark, data_dir))))


# --- reports -------------------------------------------------------------------------------

def executive_kpis(spark: SparkSession, data_dir: str, months: list[dt.date] | None = None, scored: bool = False) -> DataFrame:
    """Headline supplier and risk numbers for the executive dashboard."""
    return reports.executive_kpis(supplier_scorecard(spark, data_dir), late_delivery_risk_live(spark, data_dir, scored),
                                  months)


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume-weighted rates, high-risk orders and mean supplier score."""
    return reports.dashboard_measures(supplier_scorecard(spark, data_dir), route_efficiency_view(spark, data_dir),
                                      late_delivery_risk_live(spark, data_dir))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers and mean score per month and tier, platinum first."""
    return reports.tier_distribution(supplier_scorecard(spark, data_dir))


def top_supplier_trend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Score history of the latest month's best suppliers."""
    return reports.top_supplier_trend(supplier_scorecard(spark, data_dir), k)


def supplier_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier x month composite scores, one column per month."""
    return reports.supplier_score_matrix(supplier_scorecard(spark, data_dir))


def supplier_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier version change with previous and new tier, score and rate."""
    return reports.supplier_tier_changes(warehouse(spark, data_dir).dim_supplier)


def customer_churn_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, retained and churned customers per month and segment."""
    wh = warehouse(spark, data_dir)
    return reports.customer_churn_months(wh.fct_orders, wh.dim_customer)


def top_score_movers(spark: SparkSession, data_dir: str, month: dt.date | None = None, k: int = 10) -> DataFrame:
    """Suppliers whose score changed most in a month."""
    return reports.top_score_movers(supplier_scorecard(spark, data_dir), month, k)


def late_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of late shipments over all routes."""
    return reports.late_rate_trend(route_efficiency_view(spark, data_dir))


def riskiest_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The routes with the highest late rate in each month."""
    return reports.riskiest_routes(route_efficiency_view(spark, data_dir), k)


def route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode x region x month delivery comparison with mean route efficiency."""
    return reports.route_comparison(warehouse(spark, data_dir), route_efficiency_view(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, revenue, orders and late rate per RFM and customer segment."""
    return reports.segment_summary(customer_rfm_segments(spark, data_dir),
                                   mart_customer_segment_value(spark, data_dir))


def risk_heatmap(spark: SparkSession, data_dir: str, scored: bool = False) -> DataFrame:
    """Mean predicted risk by mode, region and month beside observed route late rates."""
    return reports.risk_heatmap(late_delivery_risk_live(spark, data_dir, scored), mart_late_delivery_risk(spark, data_dir),
                                route_efficiency_view(spark, data_dir))


def risk_breakdown(spark: SparkSession, data_dir: str, scored: bool = False) -> DataFrame:
    """Orders per month, risk band and driver with shares of the month."""
    return reports.risk_breakdown(late_delivery_risk_live(spark, data_dir, scored))


def at_risk_orders(spark: SparkSession, data_dir: str, month: dt.date | None = None,
                   shipping_mode: str | None = None, order_region: str | None = None,
                   supplier_id: int | None = None, scored: bool = False) -> DataFrame:
    """High-risk orders, optionally filtered by month, mode, region or supplier."""
    return reports.at_risk_orders(late_delivery_risk_live(spark, data_dir, scored), mart_late_delivery_risk(spark, data_dir),
                                  warehouse(spark, data_dir).fct_order_items, month, shipping_mode, order_region,
                                  supplier_id)


def risk_score_histogram(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Scored orders in equal-width score bins."""
    return reports.risk_score_histogram(scored_risk_mart(spark, data_dir), n)


def risk_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the scored risk mart."""
    return reports.risk_score_summary(scored_risk_mart(spark, data_dir))


# --- late-delivery model ---------------------------------------------------------------------

def late_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model feature rows from the risk mart, shared by training and scoring."""
    return late_risk_model.late_model_features(mart_late_delivery_risk(spark, data_dir))


def stratified_holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.20,
                             seed: int = 42) -> DataFrame:
    """Exact seeded 80/20 split of trainable orders within each class."""
    return late_risk_model.stratified_holdout_split(late_model_features(spark, data_dir), test_fraction, seed)


def model_data_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version tag of the labelled training data."""
    out = late_risk_model.model_data_fingerprint(late_model_features(spark, data_dir))
    if out.first()["rows"] == 0:
        raise ValueError("no labelled rows to fingerprint")
    return out


def _model_home(spark: SparkSession, data_dir: str) -> str:
    """The model store of a data folder: the saved model and the model job's outputs."""
    return f"{shared_dir(spark)}/late-model-{hashlib.md5(data_dir.encode()).hexdigest()[:10]}"


def _trained(spark: SparkSession, data_dir: str):
    def build():
        features = materialize(late_model_features(spark, data_dir))
        split = materialize(late_risk_model.stratified_holdout_split(features))
        version = model_data_fingerprint(spark, data_dir).first()["model_version"]
        model, metrics = late_risk_model.train(features, split, version)
        path = f"{_model_home(spark, data_dir)}/model"
        model.save(path)
        return model, metrics, path, features, split
    return _cached(spark, ("model", data_dir), build)


def train_late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and report hold-out metrics of the late-delivery classifier."""
    return _trained(spark, data_dir)[1]


def evaluate_late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix and metrics of the saved model on the hold-out rows."""
    _, _, path, features, split = _trained(spark, data_dir)
    model = late_risk_model.TrainedModel.load(path)
    test = features.join(split.where(F.col("split") == "test").select("order_id"), "order_id")
    return late_risk_model.evaluate(model.model, test)


def late_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models trained on earlier years would have told late orders apart, month by month."""
    return late_risk_model.backtest(mart_late_delivery_risk(spark, data_dir))


def score_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every mart order by the current model."""
    def build():
        model, _, _, features, _ = _trained(spark, data_dir)
        return materialize(late_risk_model.score(model, features))
    return _cached(spark, ("scores", data_dir), build)


def scored_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk mart with its prediction columns filled by the current model."""
    return late_risk_model.apply_scores(mart_late_delivery_risk(spark, data_dir), score_late_risk(spark, data_dir))


def retrain_decision(spark: SparkSession, data_dir: str, model_exists: bool = True) -> DataFrame:
    """Whether each model job should retrain given the mart size and its last training."""
    rows = mart_late_delivery_risk(spark, data_dir).count()
    return audit.retrain_decision(read_table(spark, data_dir, "task_runs"), rows, model_exists)


# --- jobs ----------------------------------------------------------------------------------

def daily_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily load job into ``out_dir`` (default: a fresh folder in the shared folder); its audit rows."""
    from orderlake.plans.jobs import daily_run as run

    return run(spark, data_dir, out_dir or _job_dir(spark, "daily-run"), earlier=_layers(spark, data_dir),
               earlier_results=_rule_results(spark, data_dir))


def replay_daily_runs(spark: SparkSession, data_dir: str, failed_dates: tuple[dt.date, ...] = (),
                      out_dir: str | None = None) -> DataFrame:
    """Run the daily job day by day through the landing history; what each run added."""
    from orderlake.plans.jobs import replay_daily_runs as run

    return run(spark, data_dir, out_dir or _job_dir(spark, "replay"), failed_dates, _layers(spark, data_dir), _rule_results(spark, data_dir))


def backfill_run(spark: SparkSession, data_dir: str, start_date: dt.date | None = None, end_date: dt.date | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Reload the warehouse from the newest good batch and rebuild all marts of a range; rows written per step."""
    from orderlake.plans.jobs import backfill_run as run

    start_date, end_date = _default_range(_layers(spark, data_dir), start_date, end_date)
    return run(spark, out_dir or _job_dir(spark, "backfill"), publishable_warehouse(spark, data_dir), start_date, end_date)


def publish_scored_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order, store the scores in the risk mart and list orders by the stored scores."""
    scored = _stored_scores(spark, data_dir)
    live = views.late_delivery_risk_live(scored).select("order_id", "predicted_risk_score", "risk_band", "risk_driver", "days_overdue")
    return scored.select("order_id", "report_month", "shipping_mode", "order_region", "model_version").join(live, "order_id").select(
        "order_id", "report_month", "shipping_mode", "order_region", "predicted_risk_score", "model_version", "risk_band",
        "risk_driver", "days_overdue")


def _stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk mart as the model job last stored it, running the job if it has not run yet."""
    from orderlake.sources.sinks import latest_snapshot

    def build():
        _trained(spark, data_dir)
        failed = late_model_job(spark, data_dir).where("status = 'failed'").collect()
        if failed:
            raise RuntimeError(failed[0]["error_message"])
        return latest_snapshot(spark, f"{_model_home(spark, data_dir)}/mart_late_delivery_risk")
    return _cached(spark, ("stored scores", data_dir), build)


def late_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the late-delivery model job into ``out_dir``; its audit rows."""
    from orderlake.plans.jobs import late_model_job as run

    return run(spark, data_dir, out_dir or _model_home(spark, data_dir),
               risk_mart=mart_late_delivery_risk(spark, data_dir))


def _job_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/{name}-{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"


# --- run audit -----------------------------------------------------------------------------

def run_health_report(spark: SparkSession, data_dir: str, k: int = 20, dag_id: str | None = None) -> DataFrame:
    """The most recent job-step audit rows."""
    return audit.run_health_report(read_table(spark, data_dir, "task_runs"), k, dag_id)


def task_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly runs, outcomes and durations per job and task."""
    return audit.task_duration_stats(read_table(spark, data_dir, "task_runs"))


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps and daily runs that exceeded their time budgets."""
    return audit.sla_breaches(read_table(spark, data_dir, "task_runs"))


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily run's true final status from its steps' last attempts."""
    return audit.daily_run_outcomes(read_table(spark, data_dir, "task_runs"))


__all__ = [name for name in dir() if not name.startswith("_")]
