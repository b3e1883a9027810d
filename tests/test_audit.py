import datetime as dt

from orderlake.plans.audit import daily_run_outcomes, retrain_decision, sla_breaches

SCHEMA = ("run_id long, dag_id string, run_name string, task_id string, execution_date date, start_ts timestamp, "
          "end_ts timestamp, duration_seconds int, status string, rows_read long, rows_written long, "
          "rows_rejected long, dq_pass_rate double, batch_id string, error_message string, created_at timestamp")


def _row(run_id, task, start_min, minutes, status="success", dag="orders_daily", run="r1", rows_read=0):
    start = dt.datetime(2020, 1, 1, 6) + dt.timedelta(minutes=start_min)
    end = start + dt.timedelta(minutes=minutes)
    return (run_id, dag, run, task, start.date(), start, end, minutes * 60, status, rows_read, 0, 0, None, None,
            None, end)


def test_sla_and_outcomes(spark):
    rows = [_row(1, "load_raw", 0, 40), _row(2, "run_staging", 40, 10, "failed"), _row(3, "run_staging", 60, 10),
            _row(4, "run_dq_checks", 70, 5), _row(5, "load_warehouse", 80, 70), _row(6, "load_marts", 160, 30),
            _row(7, "load_raw", 0, 5, run="r2"), _row(8, "run_staging", 5, 5, "skipped", run="r2")]
    runs = spark.createDataFrame(rows, SCHEMA)
    breaches = {(r["scope"], r["run_id"]): r["overrun"] for r in sla_breaches(runs).collect()}
    assert breaches == {("step", 1): 600, ("step", 5): 600, ("run", None): 190 * 60 - 10800}
    outcomes = {r["run_name"]: (r["status"], r["retried_steps"]) for r in daily_run_outcomes(runs).collect()}
    assert outcomes == {"r1": ("success", 1), "r2": ("blocked", 0)}


def test_retrain_decision(spark):
    rows = [_row(1, "check_mart_ready", 0, 1, dag="model"), _row(2, "train_model", 1, 1, dag="model", rows_read=1000),
            _row(3, "check_mart_ready", 0, 1, dag="other")]
    runs = spark.createDataFrame(rows, SCHEMA)
    got = {r["dag_id"]: (r["delta"], r["retrain"]) for r in retrain_decision(runs, 1400).collect()}
    assert got == {"model": (400, False), "other": (1400, True)}
    forced = {r["dag_id"]: r["retrain"] for r in retrain_decision(runs, 1400, model_exists=False).collect()}
    assert forced == {"model": True, "other": True}


def test_supplier_tier_changes(spark):
    from decimal import Decimal

    from orderlake.plans.reports import supplier_tier_changes

    d = dt.date
    rows = [(1, 7, "A", d(2020, 1, 1), "bronze", Decimal("0.40"), Decimal("0.5000")),
            (2, 7, "A", d(2020, 2, 1), "gold", Decimal("0.70"), Decimal("0.8000")),
            (3, 7, "A", d(2020, 3, 1), "gold", Decimal("0.72"), Decimal("0.8100")),
            (4, 7, "A", d(2020, 4, 1), "silver", Decimal("0.55"), Decimal("0.6000")),
            (5, 8, "B", d(2020, 1, 1), None, None, None)]
    dim = spark.createDataFrame(rows, "supplier_key long, supplier_id long, supplier_name string, "
                                      "effective_from date, performance_tier string, composite_score decimal(5,2), "
                                      "on_time_rate decimal(8,4)")
    got = [(r["changed_on"], r["previous_tier"], r["new_tier"], r["direction"])
           for r in supplier_tier_changes(dim).orderBy("changed_on").collect()]
    assert got == [(d(2020, 2, 1), "bronze", "gold", "up"), (d(2020, 3, 1), "gold", "gold", "same"),
                   (d(2020, 4, 1), "gold", "silver", "down")]


def test_runs_without_a_name_are_reported(spark):
    from orderlake.plans.audit import daily_run_outcomes

    rows = [(1, "site", None, "load_raw", "failed", 1), (2, "site", None, "load_raw", "success", 2), (3, "site", None, "run_staging", "failed", 3)]
    runs = spark.createDataFrame(rows, "run_id long, dag_id string, run_name string, task_id string, status string, t int").selectExpr(
        "*", "timestamp_seconds(t) AS start_ts", "timestamp_seconds(t + 1) AS end_ts")
    row = daily_run_outcomes(runs).first()
    assert (row.run_name, row.steps, row.failed_steps, row.retried_steps, row.status) == (None, 2, 1, 1, "failed")


def test_reversed_interval_overlaps_nothing(spark):
    from orderlake.plans.dimension_checks import customer_dimension_integrity
    from orderlake.plans.staging import CUSTOMER_TRACKED

    rows = [(1, 5, "2020-01-01", "2020-03-01", 0), (2, 5, "2020-02-20", "2020-02-10", 0), (3, 5, "2020-03-02", None, 1)]
    versions = spark.createDataFrame(rows, "customer_key long, customer_id long, f string, t string, is_current int").selectExpr(
        "*", "date(f) AS effective_from", "date(t) AS effective_to", "'' AS row_hash", *[f"'' AS {c}" for c in CUSTOMER_TRACKED])
    problems = {r.problem for r in customer_dimension_integrity(versions).collect()}
    assert "bad_interval" in problems and "overlap" not in problems
