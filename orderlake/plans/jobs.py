"""The daily load, month backfill and late-delivery model jobs, end to end.

Each job composes the library's steps, writes its tables under an output folder
and returns its run-audit rows (one per step, in the ``task_runs`` layout).
Everything a run writes goes to folders of its own, and a short list written last
makes it count. So a failed run changes nothing that others read, and the
next run finds its work undone and does it: batches not yet staged, checked or
applied, and mart months not yet rebuilt.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_of_key
from orderlake.plans import late_risk_model, marts, quality, reconciliation, staging
from orderlake.plans.audit import retrain_decision
from orderlake.plans.layers import FeedLayers, StagedBatches
from orderlake.plans.warehouse import FACT_TABLES, WAREHOUSE_TABLES, StoredWarehouse, Warehouse
from orderlake.schemas import RAW_FIELDS
from orderlake.session import materialize, path_exists
from orderlake.sources import landing
from orderlake.sources.ledger import SUCCESS, confirmed_batches, newest_success_batch
from orderlake.sources.run_log import reserve_ids
from orderlake.sources.sinks import read_parts, replace_parts, write_snapshot
from orderlake.sources.tables import read_table

AUDIT_SCHEMA = ("run_id long, dag_id string, run_name string, task_id string, execution_date date, "
                "start_ts timestamp, end_ts timestamp, duration_seconds int, status string, rows_read long, "
                "rows_written long, rows_rejected long, dq_pass_rate double, batch_id string, "
                "error_message string, created_at timestamp")


@dataclass
class StepLog:
    """Collects one audit row per step; a failing step is recorded, later steps are skipped. Rows get their ids when stored."""

    dag_id: str
    run_name: str
    execution_date: dt.date
    rows: list[tuple] = field(default_factory=list)
    failed: bool = False

    def step(self, task_id: str, fn, batch_id: str | None = None):
        """Run ``fn`` (returning ``(result, (read, written, rejected, dq_rate))``) and log it.

        ``batch_id`` may also be a callable evaluated after the step, for ids
        known only then (a trained model's version).
        """
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t0 = time.perf_counter()
        if self.failed:
            self._add(task_id, start, start, "skipped", (0, 0, 0, None), batch_id, None)
            return None
        try:
            result, counts = fn()
            status, error = "success", None
        except Exception as exc:
            result, counts, status, error = None, (0, 0, 0, None), "failed", str(exc)
            self.failed = True
        end = start + dt.timedelta(seconds=time.perf_counter() - t0)
        if callable(batch_id):
            batch_id = batch_id() if status == "success" else None
        self._add(task_id, start, end, status, counts, batch_id, error)
        return result

    def note(self, task_id: str, status: str, reason: str | None = None, batch_id: str | None = None,
             written: int = 0) -> None:
        """Log something that took no time of its own: a skipped step, a verdict, one table of a load."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._add(task_id, now, now, status, (0, written, 0, None), batch_id, reason)

    def _add(self, task_id, start, end, status, counts, batch_id, error):
        read, written, rejected, dq = counts
        self.rows.append((None, self.dag_id, self.run_name, task_id, self.execution_date, start, end,
                          int((end - start).total_seconds()), status, int(read), int(written), int(rejected), dq,
                          batch_id, error, end))

    def store(self, spark: SparkSession, path: str, run: str, *earlier: DataFrame) -> DataFrame:
        """Append the rows to the log at ``path``, with ids beyond those of the ``earlier`` logs; returns them.

        A failure to store them never fails the job.
        """
        try:
            ids = reserve_ids(spark, path, len(self.rows), list(earlier))
            rows = spark.createDataFrame([(i, *row[1:]) for i, row in zip(ids, self.rows)], AUDIT_SCHEMA)
            write_snapshot(rows, path, run)
            return rows
        except Exception as exc:
            logging.getLogger(__name__).warning("could not store audit rows under %s: %s", path, exc)
            return spark.createDataFrame(self.rows, AUDIT_SCHEMA)


def _new_run() -> str:
    """Run names sort in start order (microseconds), with a random suffix against collisions."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def _side_by_side(fn: Callable[[str], int], names: Iterable[str]) -> list[int]:
    """``fn`` of every name at the same time, since one small table leaves most of a cluster idle."""
    with ThreadPoolExecutor(len(WAREHOUSE_TABLES)) as pool:
        return list(pool.map(fn, names))


#: Running totals stored beside the marts, one snapshot a month.
CUSTOMER_TOTALS = "customer_totals"


class MartStore:
    """The five marts under ``path``, each month kept as the run that last rebuilt it left it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def rebuilt(self, name: str) -> DataFrame:
        """The run that last rebuilt each month of a mart: ``report_month, run``."""
        log = f"{self.path}/rebuilt"
        if not path_exists(self.spark, log):
            return self.spark.createDataFrame([], "report_month date, run string")
        return self.spark.read.parquet(log).where(F.col("mart_name") == name).groupBy("report_month").agg(F.max("run").alias("run"))

    def rebuild(self, wh: Warehouse | StoredWarehouse, name: str, months: list[dt.date], run: str, carry_on: bool = False) -> int:
        """Replace the given months of a mart, clearing those that come out empty; returns the rows written.

        With ``carry_on`` all earlier months are up to date. Customer totals then go on from those stored for the month before.
        """
        return self.rebuild_all(wh, {name: months}, run, carry_on)

    def rebuild_all(self, wh: Warehouse | StoredWarehouse, months: dict[str, list[dt.date]], run: str, carry_on: bool = False) -> int:
        """``rebuild`` several marts side by side, each for its own months; none counts before all are written.

        The tables of ``wh`` must be stored already, or each mart would compute them for itself.
        """
        months = {name: wanted for name, wanted in months.items() if wanted}
        written = sum(_side_by_side(lambda name: self._write(wh, name, months[name], run, carry_on), months))
        if "mart_customer_segment_value" in months:
            months[CUSTOMER_TOTALS] = months["mart_customer_segment_value"]
        if months:
            self.spark.createDataFrame([(name, m, run) for name in months for m in months[name]], "mart_name string, report_month date, run string").coalesce(
                1).write.mode("append").parquet(f"{self.path}/rebuilt")
        return written

    def _write(self, wh: Warehouse | StoredWarehouse, name: str, months: list[dt.date], run: str, carry_on: bool) -> int:
        if name == "mart_customer_segment_value":
            monthly = materialize(marts.customer_months(wh, months, self._totals_before(min(months)) if carry_on else None), "customer-months")
            write_snapshot(marts.customer_totals(monthly, months), f"{self.path}/{CUSTOMER_TOTALS}", run, ["report_month"])
            built = marts.mart_customer_segment_value(wh, months, monthly)
        else:
            built = marts.build_mart(wh, name, months)
        target = write_snapshot(built, f"{self.path}/{name}", run, ["report_month"])
        if not path_exists(self.spark, f"{self.path}/schemas/{name}"):
            built.limit(0).write.parquet(f"{self.path}/schemas/{name}")
        return self.spark.read.schema(built.schema).parquet(target).count()

    def _totals_before(self, month: dt.date) -> DataFrame | None:
        """Customer totals at the end of the last stored month before ``month``, or None."""
        last = self.rebuilt(CUSTOMER_TOTALS).where(F.col("report_month") < month).orderBy(F.col("report_month").desc()).first()
        if last is None:
            return None
        # The folder is named, so that no other month is listed or read.
        folder = f"{self.path}/{CUSTOMER_TOTALS}/run={last['run']}/report_month={last['report_month']}"
        if not path_exists(self.spark, folder):
            return None
        return self.spark.read.schema("customer_id long, frequency_count long, revenue decimal(38,2)").parquet(folder).withColumn(
            "report_month", F.lit(last["report_month"]))

    def read(self, name: str) -> DataFrame:
        """A mart as of the last rebuild of each month."""
        schema = self.spark.read.parquet(f"{self.path}/schemas/{name}").schema
        rows = self.spark.read.schema(schema.add("run", "string")).parquet(f"{self.path}/{name}")
        return rows.join(F.broadcast(self.rebuilt(name)), ["report_month", "run"], "left_semi").select(schema.names[:-1])


def backfill_marts_job(spark: SparkSession, data_dir: str, out_dir: str, start_date: dt.date, end_date: dt.date,
                       wh: Warehouse | None = None) -> DataFrame:
    """Rebuild all five marts for the months of a range; one audit row per mart.

    ``wh`` is the warehouse to read (default: every confirmed batch of the data
    folder). Months outside the range keep their stored rows.
    """
    months = marts.months_in_range(start_date, end_date)
    run = _new_run()
    log = StepLog("orders_backfill", f"backfill__{start_date}__{end_date}__{run}", end_date)
    wh = wh or Warehouse(FeedLayers(spark, data_dir))
    store = MartStore(spark, f"{out_dir}/marts")
    for name in marts.MART_NAMES:
        log.step(name, lambda n=name: (None, (0, store.rebuild(wh, n, months, run), 0, None)))
    return log.store(spark, f"{out_dir}/task_runs", run, read_table(spark, data_dir, "task_runs"))


class DailyRun:
    """One run of the daily job over everything earlier runs left undone.

    ``out_dir`` keeps the state between runs: landed lines and ledger, staged
    batches, rule results, the warehouse, the marts and the run log. ``data_dir`` holds
    what was landed before the first run. ``earlier`` may hand over its staged layers
    and ``earlier_results`` its rule results, if they are already built.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date | None = None,
                 earlier: FeedLayers | None = None, earlier_results: DataFrame | None = None):
        self.spark, self.data_dir, self.out = spark, data_dir, out_dir.rstrip("/")
        self.run, self.now = _new_run(), dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        self.log = StepLog("orders_daily", f"manual__{self.run}", run_date or dt.date.today())
        self.earlier = earlier or FeedLayers(spark, data_dir)
        self.earlier_results = earlier_results
        self.marts = MartStore(spark, f"{self.out}/marts")

    def _stored(self, name: str) -> DataFrame | None:
        path = f"{self.out}/{name}"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _ledger(self) -> DataFrame:
        stored = self._stored("load_ledger")
        return self.earlier.ledger if stored is None else self.earlier.ledger.unionByName(stored.select(self.earlier.ledger.columns))

    def _raw(self, run: str | None = None) -> DataFrame:
        """Lines landed by earlier runs, or by the given one."""
        path = f"{self.out}/raw/run={run}" if run else f"{self.out}/raw"
        return self.spark.read.schema(self.earlier.raw.schema).parquet(path).select(RAW_FIELDS)

    def land(self, files: DataFrame, force: bool = False) -> tuple:
        """Land waiting files: lines, quarantine and, last, the ledger rows that confirm them."""
        stored = self._raw() if path_exists(self.spark, f"{self.out}/raw") else None
        ids = [df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for df in (self.earlier.raw, stored) if df is not None]
        new = landing.Landing(files, self._ledger(), self.now, force, max(ids))
        new.lines.write.partitionBy("load_batch_id").parquet(f"{self.out}/raw/run={self.run}")
        lines = self._raw(self.run)
        write_snapshot(new.quarantined(lines), f"{self.out}/quarantine", self.run)
        write_snapshot(new.ledger_rows(lines), f"{self.out}/load_ledger", self.run)
        held = self.spark.read.parquet(f"{self.out}/quarantine").where(F.col("run") == self.run).count()
        return None, (new.files.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0], lines.count(), held, None)

    def _landed_layers(self) -> FeedLayers | None:
        """Staged tables of the batches that this and earlier runs landed, from the staging store."""
        if self._stored("load_ledger") is None or self._stored("staged") is None:
            return None
        done = self._stored("staged")
        layers = FeedLayers(self.spark, self.data_dir, ledger=self._stored("load_ledger").join(done, "batch_id", "left_semi"))
        for name in STAGED_TABLES:
            vars(layers)[name] = read_parts(self.spark, f"{self.out}/staging/{name}", "load_batch_id")
        return layers

    def stage(self) -> tuple:
        """Type and stage landed batches that are not in the staging store yet."""
        ledger, done = self._stored("load_ledger"), self._stored("staged")
        if ledger is None:
            return None, (0, 0, 0, None)
        todo = ledger.where(F.col("status") == SUCCESS).select("batch_id").distinct()
        todo = materialize(todo if done is None else todo.join(done, "batch_id", "left_anti"))
        if todo.isEmpty():
            return None, (0, 0, 0, None)
        new = FeedLayers(self.spark, self.data_dir, raw=self._raw(), ledger=ledger.join(todo, "batch_id", "left_semi"))
        for name, df in new.staged().items():
            replace_parts(df, f"{self.out}/staging/{name}", "load_batch_id", new.batch_ids(), self.run)
        todo.coalesce(1).write.mode("append").parquet(f"{self.out}/staged")
        rows = staging.staged_counts(new.staged(), new.batch_ids()).agg(F.sum("rows")).first()[0] or 0
        return None, (new.lines.count(), rows, 0, None)

    def layers(self) -> StagedBatches:
        """All staged batches: those of the data folder and those landed since."""
        landed = self._landed_layers()
        parts = [self.earlier] if landed is None else [self.earlier, landed]
        ledger = self.earlier.ledger if landed is None else self.earlier.ledger.unionByName(landed.ledger.select(self.earlier.ledger.columns))
        return StagedBatches(self.spark, self.data_dir, parts, ledger)

    def check(self) -> tuple:
        """Evaluate the quality rules on batches without stored results and log each new verdict."""
        stored = self._stored("dq_results")
        rules = quality.load_rules(read_table(self.spark, self.data_dir, "quality_rules"))
        fresh = []
        for part in self.layers().parts:
            ids = part.batch_ids()
            if stored is not None:
                ids = ids.join(stored.select(F.col("batch_id").alias("load_batch_id")), "load_batch_id", "left_anti")
            ids = materialize(ids)
            if part is self.earlier and self.earlier_results is not None:
                fresh.append(self.earlier_results.join(ids.select(F.col("load_batch_id").alias("batch_id")), "batch_id", "left_semi"))
            elif not ids.isEmpty():
                targets = {t: part.staged()[t].join(ids, "load_batch_id", "left_semi") for t in ("stg_orders", "stg_order_items", "stg_customers")}
                fresh.append(quality.evaluate_rules(rules, targets, ids))
        for i, results in enumerate(fresh):
            write_snapshot(results.withColumn("checked_at", F.lit(self.now).cast("timestamp")), f"{self.out}/dq_results", f"{self.run}-{i}")
        if not fresh:
            return None, (0, 0, 0, None)
        new = self._stored("dq_results").where(F.col("run").startswith(self.run))
        summary = materialize(quality.quality_summary(new, new.select(F.col("batch_id").alias("load_batch_id"))))
        for verdict in quality.publishable_batches(summary).orderBy("batch_id").toLocalIterator():
            blocked = None if verdict["publish"] else f"blocked by {verdict['blocking_rules']} critical rules"
            self.log.note("publish_gate", "skipped" if blocked else "success", blocked, verdict["batch_id"])
        n = new.count()
        return None, (n, n, 0, summary.agg(F.avg("overall_pass_rate")).first()[0])

    def to_apply(self) -> DataFrame:
        """Publishable batches that no completed run has applied."""
        results = self._stored("dq_results")
        summary = quality.quality_summary(results, results.select(F.col("batch_id").alias("load_batch_id")))
        ready = quality.publishable_batches(summary).where("publish").select("batch_id")
        if StoredWarehouse.exists(self.spark, f"{self.out}/warehouse"):
            ready = ready.join(StoredWarehouse(self.spark, f"{self.out}/warehouse").applied, "batch_id", "left_anti")
        return ready.select(F.col("batch_id").alias("load_batch_id"))

    def load(self, only: DataFrame | None = None) -> tuple:
        """Apply waiting batches (or those of them in ``only``) to the stored warehouse, in ledger order."""
        path = f"{self.out}/warehouse"
        ready = self.to_apply()
        ready = materialize(ready if only is None else ready.join(only, "load_batch_id", "left_semi"))
        if ready.isEmpty():
            return None, (0, 0, 0, None)
        before = StoredWarehouse(self.spark, path) if StoredWarehouse.exists(self.spark, path) else None
        wh = Warehouse(self.layers(), ready, previous=before)
        written = store_warehouse(wh, path, self.run, self.log)
        rejected = wh.fact_load_rejects().where(~F.col("outcome").isin("written", "already_loaded")).agg(F.sum("rows")).first()[0] or 0
        return None, (wh.orders.count(), written, rejected, None)

    def rebuild_marts(self) -> tuple:
        """Rebuild in each mart the months that were touched since their last rebuild.

        Customer values are totals up to the end of a month, so there all later months follow.
        """
        if not StoredWarehouse.exists(self.spark, f"{self.out}/warehouse"):
            return None, (0, 0, 0, None)
        wh = StoredWarehouse(self.spark, f"{self.out}/warehouse")
        touched = wh.applied.where("report_month IS NOT NULL").groupBy("report_month").agg(F.max("run").alias("touched"))
        due = {}
        for name in marts.MART_NAMES:
            stale = touched.join(self.marts.rebuilt(name), "report_month", "left").where("run IS NULL OR run < touched")
            months = sorted(r["report_month"] for r in stale.select("report_month").collect())
            if months and name == "mart_customer_segment_value":
                months = sorted(r["report_month"] for r in touched.where(F.col("report_month") >= months[0]).collect())
            due[name] = months
        return None, (0, self.marts.rebuild_all(wh, due, self.run, carry_on=True), 0, None)

    def finish(self) -> DataFrame:
        self.log.note("log_final_run", "failed" if self.log.failed else "success")
        return self.log.store(self.spark, f"{self.out}/task_runs", self.run, read_table(self.spark, self.data_dir, "task_runs"))


def store_warehouse(wh: Warehouse, path: str, run: str, log: StepLog, whole: bool = False) -> int:
    """Store what ``wh`` adds to the warehouse at ``path``, or with ``whole`` all of it, and list its batches as applied.

    The list is written last, so that a run that fails on the way changes nothing. Logs one row per table; returns the rows written.
    """
    spark = wh.spark

    def store(name: str) -> int:
        fact = name in FACT_TABLES
        table = getattr(wh, f"new_{name}") if fact and not whole else wh.dim_product_full if name == "dim_product" else wh.table(name)
        target = write_snapshot(table, f"{path}/{name}", run, ["order_year"] if fact else [])
        table.limit(0).write.mode("ignore").parquet(f"{path}/schemas/{name}")
        return spark.read.schema(table.schema).parquet(target).count()

    # What several tables are built from comes first, so that none of them builds it again.
    wh.layers.staged(), wh.batches
    dimensions = [name for name in WAREHOUSE_TABLES if name not in FACT_TABLES]
    rows = [*_side_by_side(store, dimensions), *_side_by_side(store, FACT_TABLES[:2]), *_side_by_side(store, FACT_TABLES[2:])]
    for name, n in zip([*dimensions, *FACT_TABLES], rows):
        log.note(f"load_{name}", "success", written=n)
    batches, orders = wh.batches, wh.orders
    if whole and wh.previous is not None:
        batches = batches.unionByName(wh.previous.batches.join(batches, "batch_id", "left_anti"))
        orders = wh.layers.stg_orders
    touched = staging.late_arrival_months(orders, batches).select(F.col("load_batch_id").alias("batch_id"), "report_month")
    batches.select("batch_id").join(touched, "batch_id", "left").withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{path}/applied")
    StoredWarehouse(spark, path).merge_runs(run)
    return sum(rows)


def load_warehouse_job(wh: Warehouse, out_dir: str) -> DataFrame:
    """Store all nine tables of ``wh`` under ``out_dir`` for later jobs to continue from; returns the run log's rows, one per table and step."""
    run = _new_run()
    log = StepLog("orders_history", f"manual__{run}", dt.date.today())

    def load():
        written = store_warehouse(wh, f"{out_dir}/warehouse", run, log, whole=True)
        rejected = wh.fact_load_rejects().where(~F.col("outcome").isin("written", "already_loaded")).agg(F.sum("rows")).first()[0] or 0
        return None, (wh.orders.count(), written, rejected, None)

    log.step("load_warehouse", load)
    return log.store(wh.spark, f"{out_dir}/task_runs", run, wh.layers.table("task_runs"))


def correct_facts_job(out_dir: str, base: Warehouse) -> DataFrame:
    """Give stored order and shipment facts the outcome of their orders' newest rows, then rebuild the marts of the months concerned.

    ``base`` knows all staged rows; it is stored first if ``out_dir`` holds no warehouse yet. Only fact
    folders that hold a stale fact are written anew. Returns each month's facts, corrections, and
    late orders before and after.
    """
    spark, run = base.spark, _new_run()
    log, path = StepLog("orders_corrections", f"manual__{run}", dt.date.today()), f"{out_dir}/warehouse"
    if not StoredWarehouse.exists(spark, path):
        log.step("load_warehouse", lambda: (None, (0, store_warehouse(base, path, run, log, whole=True), 0, None)))
    state: dict = {}

    def correct():
        stored, latest = StoredWarehouse(spark, path), materialize(reconciliation.latest_orders(base), "latest-orders")
        late, stale = F.col("is_late_flag") == 1, F.col("stale")
        numbers = {"fct_orders": {"orders": F.lit(True), "corrected_orders": stale, "late_before": F.col("was_late") == 1, "late_after": late},
                   "fct_shipments": {"shipments": F.lit(True), "corrected_shipments": stale}}
        found = [reconciliation.with_latest(table, stored.facts(table), latest).groupBy("run", month_of_key(F.col("order_date_key")).alias("report_month")).agg(
            *[F.count_if(what).alias(name) for name, what in counted.items()]) for table, counted in numbers.items()]
        counts = materialize(found[0].unionByName(found[1], allowMissingColumns=True).na.fill(0), "corrections")
        changed = counts.where("corrected_orders + corrected_shipments > 0")
        folders = [r["run"] for r in changed.select("run").distinct().collect()]
        if folders:
            stored.rewrite_facts(run, folders, lambda table, rows: reconciliation.with_latest(table, rows, latest) if table in numbers else rows)
        state["counts"], state["months"] = counts, sorted(r["report_month"] for r in changed.select("report_month").distinct().collect())
        read, written = counts.agg(F.sum(F.col("orders") + F.col("shipments")), F.sum(F.col("corrected_orders") + F.col("corrected_shipments"))).first()
        return None, (read or 0, written or 0, 0, None)

    def rebuild():
        store, wh = MartStore(spark, f"{out_dir}/marts"), StoredWarehouse(spark, path)
        return None, (0, store.rebuild_all(wh, dict.fromkeys(marts.MART_NAMES, state["months"]), run), 0, None)

    log.step("correct_facts", correct)
    log.step("rebuild_marts", rebuild)
    log.store(spark, f"{out_dir}/task_runs", run, base.layers.table("task_runs"))
    if log.failed:
        raise RuntimeError(next(row[-2] for row in log.rows if row[8] == "failed"))
    columns = ["orders", "corrected_orders", "corrected_shipments", "late_before", "late_after"]
    return state["counts"].groupBy("report_month").agg(*[F.sum(c).alias(c) for c in columns])


STAGED_TABLES = ["stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_suppliers"]


def daily_run(spark: SparkSession, data_dir: str, out_dir: str, run_date: dt.date | None = None,
              force: bool = False, earlier: FeedLayers | None = None, earlier_results: DataFrame | None = None) -> DataFrame:
    """Land new files, stage and check the new batches, gate, load the warehouse, rebuild touched months, audit.

    Every step also takes up what earlier runs into ``out_dir`` left undone. A
    batch that the quality gate blocks waits until its stored results pass.
    """
    job = DailyRun(spark, data_dir, out_dir, run_date, earlier, earlier_results)
    job.log.step("load_raw", lambda: job.land(read_table(spark, data_dir, "landing_files"), force))
    job.log.step("run_staging", job.stage)
    job.log.step("run_dq_checks", job.check)
    if not job.log.failed and job.to_apply().isEmpty() and not StoredWarehouse.exists(spark, f"{job.out}/warehouse"):
        job.log.note("load_warehouse", "skipped", "every batch is blocked by the quality gate")
        job.log.note("load_marts", "skipped", "every batch is blocked by the quality gate")
    else:
        job.log.step("load_warehouse", job.load)
        job.log.step("load_marts", job.rebuild_marts)
    return job.finish()


def replay_daily_runs(spark: SparkSession, data_dir: str, out_dir: str, failed_dates: tuple[dt.date, ...] = (),
                      earlier: FeedLayers | None = None, earlier_results: DataFrame | None = None) -> DataFrame:
    """Run the daily job once for each day on which a batch was first loaded, oldest first.

    Every run applies the publishable batches up to its day that are still waiting and
    rebuilds the marts' touched months. Runs on ``failed_dates`` stop before the
    warehouse; the next one catches up. Returns what each run added.
    """
    layers = earlier or FeedLayers(spark, data_dir)
    days = [r[0] for r in layers.batches.select("effective_date").distinct().orderBy(F.col("effective_date").asc_nulls_first()).collect()]
    rows = []
    for day in days:
        job = DailyRun(spark, data_dir, out_dir, day, layers, earlier_results)
        job.log.step("run_dq_checks", job.check)
        due = layers.batches.where("effective_date IS NULL" if day is None else F.col("effective_date").isNull() | (F.col("effective_date") <= day))
        waiting = job.to_apply()
        own = layers.batches.where(F.col("effective_date").eqNullSafe(F.lit(day)))
        passed = quality.publishable_batches(quality.quality_summary(job._stored("dq_results"), layers.batch_ids())).where("publish")
        blocked = own.join(passed, "batch_id", "left_anti").count()
        if day in failed_dates:
            job.log.note("load_warehouse", "failed", "stopped before the warehouse step")
            job.log.failed = True
        else:
            job.log.step("load_warehouse", lambda: job.load(due.select(F.col("batch_id").alias("load_batch_id"))))
            job.log.step("load_marts", job.rebuild_marts)
        job.finish()
        if job.log.failed and day not in failed_dates:
            raise RuntimeError(f"the run of {day} failed: {[r[-2] for r in job.log.rows if r[8] == 'failed']}")
        rows.append((day, job.run, blocked))
    runs = spark.createDataFrame(rows, "run_date date, run string, batches_blocked long")
    if not StoredWarehouse.exists(spark, f"{out_dir}/warehouse"):
        applied = spark.createDataFrame([], "run string, batch_id string, report_month date")
        added = {f: spark.createDataFrame([], "load_batch_id string") for f in FACT_TABLES}
    else:
        wh = StoredWarehouse(spark, f"{out_dir}/warehouse")
        applied, added = wh.applied, {f: getattr(wh, f) for f in FACT_TABLES}
    found = runs.join(applied.groupBy("run").agg(F.count_distinct("batch_id").alias("batches_applied"),
                                                 F.count_distinct("report_month").alias("months_rebuilt")), "run", "left")
    run_of = applied.select("run", F.col("batch_id").alias("load_batch_id")).distinct()
    for fact, name in zip(FACT_TABLES, ("orders_added", "lines_added", "shipments_added")):
        found = found.join(added[fact].join(run_of, "load_batch_id").groupBy("run").agg(F.count("*").alias(name)), "run", "left")
    names = ["batches_applied", "batches_blocked", "orders_added", "lines_added", "shipments_added", "months_rebuilt"]
    return found.select("run_date", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def backfill_run(spark: SparkSession, out_dir: str, base: Warehouse, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Apply the newest good batch on top of ``base``, then rebuild every mart for the months of a range.

    Changes to customers and suppliers are dated ``end_date``. The warehouse tables and
    marts are stored under ``out_dir``. Returns one row per step: the warehouse, then each month.
    """
    months, run = marts.months_in_range(start_date, end_date), _new_run()
    newest = newest_success_batch(base.layers.ledger).select(F.col("batch_id").alias("load_batch_id"))
    if newest.isEmpty():
        raise ValueError("the ledger has no successful load")
    log = StepLog("orders_backfill", f"backfill__{start_date}__{end_date}__{run}", end_date)
    wh = Warehouse(base.layers, newest, effective_date=end_date, previous=base)
    store = MartStore(spark, f"{out_dir}/marts")

    def warehouse_step():
        store_warehouse(wh, f"{out_dir}/warehouse", run, log, whole=True)
        return None, (0, wh.new_fct_orders.count() + wh.new_fct_order_items.count(), 0, None)

    def marts_step(part: list[dt.date]):
        return None, (0, store.rebuild_all(wh, dict.fromkeys(marts.MART_NAMES, part), run), 0, None)

    log.step("backfill_warehouse", warehouse_step)
    steps = [("backfill_warehouse", None, log.rows[-1][8], log.rows[-1][10])]
    log.step("backfill_marts", lambda: marts_step(months))
    if log.rows[-1][8] == "success":
        built = None
        for name in marts.MART_NAMES:
            rows = store.read(name).groupBy("report_month").agg(F.count("*").alias("rows"))
            built = rows if built is None else built.unionByName(rows)
        sizes = {r["report_month"]: r["rows"] for r in built.groupBy("report_month").agg(F.sum("rows").alias("rows")).collect()}
        steps += [("backfill_marts", month, "success", sizes.get(month, 0)) for month in months]
    else:
        # One month's failure leaves the others to be built on their own.
        for month in months:
            log.failed, run = steps[0][2] == "failed", _new_run()
            log.step("backfill_marts", lambda m=month: marts_step([m]))
            steps.append(("backfill_marts", month, "success" if log.rows[-1][8] == "success" else "failed", log.rows[-1][10]))
    log.note("backfill_summary", "failed" if any(s[2] == "failed" for s in steps) else "success", written=sum(s[3] for s in steps))
    log.store(spark, f"{out_dir}/task_runs", run, base.layers.table("task_runs"))
    return spark.createDataFrame(steps, "task_id string, report_month date, status string, rows_written long")


def late_model_job(spark: SparkSession, data_dir: str, out_dir: str, retrain_threshold: int = 500,
                   num_trees: int = 200, max_depth: int = 12, risk_mart: DataFrame | None = None) -> DataFrame:
    """Check the risk mart, retrain or load the model, score every order, audit each step.

    ``risk_mart`` is the current late-delivery risk mart; by default it is built
    from the data folder. Whether to retrain follows from this job's own log under ``out_dir``.
    """
    run = _new_run()
    log_path = f"{out_dir}/task_runs"
    log = StepLog("late_delivery_model", f"manual__{run}", dt.date.today())
    state: dict = {}

    def check():
        mart = risk_mart if risk_mart is not None else materialize(
            marts.mart_late_delivery_risk(Warehouse(FeedLayers(spark, data_dir))))
        n = mart.count()
        if n == 0:
            raise ValueError("the late-delivery risk mart is empty")
        state["mart"], state["rows"] = mart, n
        return None, (n, 0, 0, None)

    log.step("check_mart_ready", check)
    model_path = f"{out_dir}/model"

    def train_or_load():
        features = materialize(late_risk_model.late_model_features(state["mart"]))
        retrain = not path_exists(spark, f"{model_path}/meta")
        if not retrain and not path_exists(spark, log_path):
            # A model saved outside this job counts if it was trained on the same data.
            current = late_risk_model.model_data_fingerprint(features).first()["model_version"]
            retrain = late_risk_model.TrainedModel.load(model_path).version != current
        elif not retrain:
            decision = retrain_decision(spark.read.parquet(log_path), state["rows"], True, retrain_threshold)
            retrain = decision.where("retrain").count() > 0
        if retrain:
            split = materialize(late_risk_model.stratified_holdout_split(features))
            version = late_risk_model.model_data_fingerprint(features).first()["model_version"]
            model, metrics = late_risk_model.train(features, split, version, num_trees, max_depth)
            model.save(model_path)
            n_train = metrics.first()["n_train"]
        else:
            model, n_train = late_risk_model.TrainedModel.load(model_path), 0
        state["model"], state["features"] = model, features
        return None, (state["rows"], n_train, 0, None)

    log.step("train_model", train_or_load, batch_id=lambda: state["model"].version)

    def score_step():
        scores = late_risk_model.score(state["model"], state["features"])
        write_snapshot(late_risk_model.apply_scores(state["mart"], scores), f"{out_dir}/mart_late_delivery_risk", run, ["report_month"])
        return None, (state["rows"], scores.count(), 0, None)

    log.step("score_orders", score_step)
    return log.store(spark, log_path, run, read_table(spark, data_dir, "task_runs"))
