import os

from pyspark.sql import functions as F

from orderlake.plans import jobs
from orderlake.plans.jobs import DailyRun, MartStore, daily_run, replay_daily_runs
from orderlake.plans.layers import FeedLayers
from orderlake.plans.marts import MART_NAMES, build_mart
from orderlake.plans.warehouse import FACT_TABLES, StoredWarehouse, Warehouse
from orderlake.session import materialize
from orderlake.sources.run_log import reserve_ids
from orderlake.sources.sinks import insert_if_absent, read_parts, replace_parts


def test_insert_if_absent_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a", 2020), (1, "b", 2020), (2, "c", 2021)], "k long, v string, y int")
    assert insert_if_absent(df, path, ["k"], [F.col("v")], ["y"]) == 2
    assert insert_if_absent(df, path, ["k"], [F.col("v")], ["y"]) == 0
    more = spark.createDataFrame([(2, "z", 2021), (3, "d", 2022)], "k long, v string, y int")
    assert insert_if_absent(more, path, ["k"], partition_cols=["y"]) == 1
    got = {r["k"]: r["v"] for r in spark.read.parquet(path).collect()}
    assert got == {1: "a", 2: "c", 3: "d"}


def test_replaced_parts_lose_their_old_rows(spark, tmp_path):
    path = str(tmp_path / "staged")

    def replace(rows, batches, run):
        replace_parts(spark.createDataFrame(rows, "load_batch_id string, x int"), path, "load_batch_id",
                      spark.createDataFrame([(b,) for b in batches], "load_batch_id string"), run)
        return sorted(tuple(r) for r in read_parts(spark, path, "load_batch_id").select("load_batch_id", "x").collect())

    assert replace([("b1", 1), ("b2", 2)], ["b1", "b2"], "1") == [("b1", 1), ("b2", 2)]
    assert replace([("b2", 20), ("b2", 21)], ["b2"], "2") == [("b1", 1), ("b2", 20), ("b2", 21)]
    # A part staged again without rows keeps none.
    assert replace([], ["b1"], "3") == [("b2", 20), ("b2", 21)]
    # Rows without an entry in the list, as a failed run leaves them, do not count.
    spark.createDataFrame([("b1", 9)], "load_batch_id string, x int").write.partitionBy("load_batch_id").parquet(f"{path}/rows/run=4")
    assert read_parts(spark, path, "load_batch_id").count() == 2


def test_jobs_at_once_never_share_a_run_id(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    earlier = spark.createDataFrame([(250,)], "run_id long")
    with ThreadPoolExecutor(8) as pool:
        got = list(pool.map(lambda n: reserve_ids(spark, str(tmp_path / "task_runs"), n, [earlier]), [3, 150, 1, 0, 99, 100, 101, 7]))
    ids = [i for part in got for i in part]
    assert [len(part) for part in got] == [3, 150, 1, 0, 99, 100, 101, 7]
    assert len(set(ids)) == len(ids) and min(ids) > 250


def test_many_runs_are_merged_into_few_folders(spark, small_dir, tmp_path, monkeypatch):
    from orderlake import entrypoints as q

    monkeypatch.setattr(StoredWarehouse, "MERGE_AFTER", 3)
    path = str(tmp_path / "warehouse")
    facts = {name: materialize(q.warehouse(spark, small_dir).table(name)) for name in FACT_TABLES}
    for i in range(10):
        for name, fact in facts.items():
            fact.where(F.col("order_id") % 10 == i).write.partitionBy("order_year").parquet(f"{path}/{name}/run={i}")
            fact.limit(0).write.mode("ignore").parquet(f"{path}/schemas/{name}")
        spark.createDataFrame([(str(i), f"b{i}", None)], "run string, batch_id string, report_month date").write.mode("append").parquet(f"{path}/applied")
        if i == 4:
            # A merge that stops before its list is written changes nothing.
            with monkeypatch.context() as patch:
                patch.setattr(spark, "createDataFrame", None)
                try:
                    StoredWarehouse(spark, path).merge_runs("broken")
                except TypeError:
                    pass
        StoredWarehouse(spark, path).merge_runs(str(i))
        stored = StoredWarehouse(spark, path)
        assert len(stored.folders) <= 5
        assert stored.fct_orders.count() == facts["fct_orders"].where(F.col("order_id") % 10 <= i).count()
    assert all(same_rows(getattr(stored, name), fact) for name, fact in facts.items())


def test_daily_run_continues_from_a_backfill(spark, data_root, tmp_path):
    import datetime as dt

    from orderlake import entrypoints as q

    mid_dir, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "store")
    steps = q.backfill_run(spark, mid_dir, dt.date(2017, 11, 1), dt.date(2017, 12, 31), out).collect()
    assert {r.status for r in steps} == {"success"}
    stored, base = StoredWarehouse(spark, f"{out}/warehouse"), q.publishable_warehouse(spark, mid_dir)
    before = stored.fct_orders.count()
    assert before + stored.fct_order_items.count() == base.fct_orders.count() + base.fct_order_items.count() + steps[0].rows_written
    log = q.daily_run(spark, mid_dir, out)
    assert log.where("status = 'failed'").count() == 0
    assert StoredWarehouse(spark, f"{out}/warehouse").fct_orders.count() >= before
    ids = spark.read.parquet(f"{out}/task_runs").select("run_id")
    assert ids.count() == ids.distinct().count() > 20


def test_daily_run_twice_adds_nothing_the_second_time(spark, data_root, tmp_path):
    # The mid-size tables have a batch that passes the quality gate.
    mid_dir = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "daily")
    first = {r["task_id"]: r for r in daily_run(spark, mid_dir, out).collect()}
    assert first["load_raw"]["status"] == "success"
    orders = spark.read.parquet(os.path.join(out, "warehouse", "fct_orders")).count()
    second = {r["task_id"]: r for r in daily_run(spark, mid_dir, out).collect()}
    assert second["load_raw"]["rows_written"] == 0
    assert spark.read.parquet(os.path.join(out, "warehouse", "fct_orders")).count() == orders
    assert all(r["status"] in ("success", "skipped") for r in second.values())


def test_backfill_replaces_requested_months_only(spark, small_dir, tmp_path):
    import datetime as dt

    from orderlake import entrypoints as q
    from orderlake.plans import marts
    from orderlake.plans.jobs import MartStore, backfill_marts_job

    wh = q.warehouse(spark, small_dir)
    out = str(tmp_path / "backfill")
    first = backfill_marts_job(spark, small_dir, out, dt.date(2015, 1, 1), dt.date(2017, 12, 31), wh)
    assert first.count() == 5 and first.where("status != 'success'").count() == 0
    stored = materialize(MartStore(spark, f"{out}/marts").read("mart_supplier_performance"))
    assert stored.count() == marts.mart_supplier_performance(wh).count()
    # A second backfill of one month leaves the other months as they were.
    backfill_marts_job(spark, small_dir, out, dt.date(2016, 3, 1), dt.date(2016, 3, 31), wh)
    again = MartStore(spark, f"{out}/marts").read("mart_supplier_performance")
    cols = stored.columns
    assert again.select(*cols).exceptAll(stored.select(*cols)).count() == 0
    assert stored.select(*cols).exceptAll(again.select(*cols)).count() == 0


def same_rows(a, b, columns=None):
    columns = columns or sorted(set(a.columns) & set(b.columns))
    a, b = materialize(a.select(columns)), materialize(b.select(columns))
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_next_run_catches_up_after_failed_steps(spark, small_dir, tmp_path, monkeypatch):
    layers = FeedLayers(spark, small_dir)
    # Every batch passes, so that all steps have work.
    monkeypatch.setattr(jobs.quality, "load_rules", lambda rules: [jobs.quality.Rule("rows", "stg_orders", None, "row_count", "critical")])

    def fail(self, *args):
        raise RuntimeError("broken for the test")

    for broken in ("land", "stage", "check", "load", "rebuild_marts"):
        with monkeypatch.context() as patch:
            patch.setattr(DailyRun, broken, fail)
            failed = daily_run(spark, small_dir, str(tmp_path / "late"), earlier=layers)
            assert failed.where("status = 'failed' AND task_id <> 'log_final_run'").count() == 1
    last = daily_run(spark, small_dir, str(tmp_path / "late"), earlier=layers)
    assert last.where("status = 'failed'").count() == 0
    late = StoredWarehouse(spark, str(tmp_path / "late" / "warehouse"))
    landed = spark.read.parquet(str(tmp_path / "late" / "load_ledger")).where("status = 'SUCCESS'").select("batch_id")
    assert landed.join(late.applied, "batch_id", "left_anti").count() == 0
    ids = spark.read.parquet(str(tmp_path / "late" / "task_runs")).select("run_id")
    assert ids.count() == ids.distinct().count()
    everything = Warehouse(DailyRun(spark, small_dir, str(tmp_path / "late"), earlier=layers).layers())
    for fact in FACT_TABLES:
        assert same_rows(getattr(late, fact), getattr(everything, fact))
    for mart in MART_NAMES:
        assert same_rows(MartStore(spark, str(tmp_path / "late" / "marts")).read(mart), build_mart(everything, mart))


def test_replay_with_a_failed_day_ends_in_the_same_state(spark, data_root, tmp_path):
    mid_dir = os.path.join(data_root, "sf0.01")
    layers = FeedLayers(spark, mid_dir)
    runs = replay_daily_runs(spark, mid_dir, str(tmp_path / "good"), earlier=layers).orderBy("run_date").collect()
    assert sum(r.batches_applied + r.batches_blocked for r in runs) == layers.batches.count()
    applied = StoredWarehouse(spark, str(tmp_path / "good" / "warehouse"))
    whole = Warehouse(layers, applied.applied.select(F.col("batch_id").alias("load_batch_id")).distinct())
    for table in ("dim_customer", "dim_supplier", *FACT_TABLES):
        assert same_rows(getattr(applied, table), getattr(whole, table)), table


def test_new_shipping_mode_moves_no_key(spark):
    from orderlake.plans.warehouse import extend_dim_shipping_mode, seed_dim_shipping_mode

    schema = "shipping_mode_name string, avg_days_committed int, service_tier string"
    old = [("Same Day", 0, "a"), ("First Class", 1, "b")]
    before = seed_dim_shipping_mode(spark.createDataFrame(old, schema))
    after = extend_dim_shipping_mode(before, spark.createDataFrame([("Express", 1, "x"), ("First Class", 9, "z"), *old[:1]], schema))
    rows = {r.shipping_mode_name: r for r in after.collect()}
    assert all(rows[r.shipping_mode_name] == r for r in before.collect())
    assert rows["Express"].shipping_mode_key == 3


def test_customer_totals_go_on_from_the_month_before(spark, small_dir, tmp_path):
    import datetime as dt

    from orderlake import entrypoints as q

    wh = q.warehouse(spark, small_dir)
    months = [r[0] for r in q.mart_customer_segment_value(spark, small_dir).select("report_month").distinct().orderBy("report_month").collect()]
    store = MartStore(spark, str(tmp_path / "marts"))
    for part, run in ((months[:-3], "1"), (months[-3:-1], "2"), (months[-1:], "3")):
        store.rebuild(wh, "mart_customer_segment_value", part, run, carry_on=True)
    assert same_rows(store.read("mart_customer_segment_value"), q.mart_customer_segment_value(spark, small_dir))

    class LastMonthOnly:
        """Fails the test if older facts are needed."""
        fct_orders = wh.fct_orders.where(F.col("order_date_key") >= int(months[-1].strftime("%Y%m%d")))
        dim_customer = wh.dim_customer

    store.rebuild(LastMonthOnly, "mart_customer_segment_value", months[-1:], "4", carry_on=True)
    assert same_rows(store.read("mart_customer_segment_value"), q.mart_customer_segment_value(spark, small_dir))
    assert store._totals_before(dt.date(1990, 1, 1)) is None
