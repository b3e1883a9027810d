"""Job-step audit analytics over the run log (``task_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Time budgets in seconds per daily step, and for a whole daily run.
STEP_BUDGETS = {"load_raw": 1800, "run_staging": 2700, "load_warehouse": 3600, "load_marts": 1800}
RUN_BUDGET = 10800

# Steps of the daily load whose last attempts decide a run's status.
DAILY_STEPS = ["load_raw", "run_staging", "run_dq_checks", "load_warehouse", "load_marts"]

HEALTH_COLUMNS = ["run_id", "dag_id", "run_name", "task_id", "execution_date", "start_ts", "end_ts",
                  "duration_seconds", "status", "rows_read", "rows_written", "rows_rejected", "dq_pass_rate",
                  "batch_id", "error_message", "created_at"]


def run_health_report(runs: DataFrame, k: int = 20, dag_id: str | None = None) -> DataFrame:
    """The ``k`` most recent audit rows (created_at desc, NULL last, then run_id desc)."""
    if dag_id is not None:
        runs = runs.where(F.col("dag_id") == dag_id)
    return runs.orderBy(F.col("created_at").desc_nulls_last(), F.col("run_id").desc()).limit(k).select(
        *HEALTH_COLUMNS)


def task_duration_stats(runs: DataFrame) -> DataFrame:
    """Per job, task and month: attempts, outcomes and durations of successful runs."""
    status = F.lower(F.col("status"))
    ok = status == "success"
    return runs.groupBy("dag_id", "task_id", F.trunc("execution_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(ok).cast("long").alias("successes"),
        F.count_if(status == "failed").cast("long").alias("failures"),
        F.count_if(status == "skipped").cast("long").alias("skipped"),
        F.avg(F.when(ok, F.col("duration_seconds"))).alias("avg_seconds"),
        F.max(F.when(ok, F.col("duration_seconds"))).cast("int").alias("max_seconds"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_written"))), F.lit(0)).cast("long").alias("rows_written"))


def sla_breaches(runs: DataFrame) -> DataFrame:
    """Steps over their budget, and whole runs whose span exceeds the run budget."""
    budget = None
    for task, seconds in STEP_BUDGETS.items():
        budget = F.when(F.col("task_id") == task, seconds) if budget is None else budget.when(
            F.col("task_id") == task, seconds)
    steps = runs.withColumn("budget_seconds", budget.cast("long")).where(
        F.col("budget_seconds").isNotNull() & (F.col("duration_seconds") > F.col("budget_seconds"))).select(
        F.lit("step").alias("scope"), "run_id", "dag_id", "run_name", "task_id",
        F.col("duration_seconds").cast("long").alias("seconds"), "budget_seconds")
    spans = runs.groupBy("dag_id", "run_name").agg(
        (F.unix_micros(F.max("end_ts")) - F.unix_micros(F.min("start_ts"))).alias("_micros"))
    whole = spans.withColumn("seconds", F.floor(F.col("_micros") / 1_000_000).cast("long")).where(
        F.col("seconds") > RUN_BUDGET).select(
        F.lit("run").alias("scope"), F.lit(None).cast("long").alias("run_id"), "dag_id", "run_name",
        F.lit(None).cast("string").alias("task_id"), "seconds", F.lit(RUN_BUDGET).cast("long").alias(
            "budget_seconds"))
    return steps.unionByName(whole).withColumn("overrun", F.col("seconds") - F.col("budget_seconds"))


def daily_run_outcomes(runs: DataFrame) -> DataFrame:
    """True final status of each daily run from its steps' last attempts."""
    same = Window.partitionBy("dag_id", "run_name", "task_id")
    steps = runs.where(F.col("task_id").isin(DAILY_STEPS)).withColumns({
        "_attempts": F.count(F.lit(1)).over(same),
        "_last": F.row_number().over(same.orderBy(F.col("start_ts").desc_nulls_last(), F.col("run_id").desc())) == 1})
    last = F.col("_last")
    # One aggregate without joins: runs without a name are a group like any other.
    per_run = steps.groupBy("dag_id", "run_name").agg(
        F.count_if(last).cast("long").alias("steps"),
        F.count_if(last & (F.col("status") == "failed")).cast("long").alias("failed_steps"),
        F.count_if(last & (F.col("status") == "skipped")).cast("long").alias("skipped_steps"),
        F.count_if(last & (F.col("_attempts") > 1)).cast("long").alias("retried_steps"),
        F.min("start_ts").alias("started"), F.max("end_ts").alias("ended"))
    status = (F.when(F.col("failed_steps") > 0, "failed").when(F.col("skipped_steps") > 0, "blocked")
              .when(F.col("steps") < len(DAILY_STEPS), "incomplete").otherwise("success"))
    return per_run.select(
        "dag_id", "run_name", "steps", "failed_steps", "skipped_steps", "retried_steps", status.alias("status"),
        "started", "ended")


def last_training(runs: DataFrame) -> DataFrame:
    """Per model job: the mart size recorded by its latest successful training."""
    jobs = runs.where(F.col("task_id") == "check_mart_ready").select("dag_id").distinct()
    trained = runs.where((F.col("task_id") == "train_model") & (F.col("status") == "success"))
    latest = trained.groupBy("dag_id").agg(
        F.max_by("rows_read", F.struct(F.col("created_at"), F.col("run_id"))).alias("_rows"))
    return jobs.join(latest, "dag_id", "left").select(
        "dag_id", F.coalesce("_rows", F.lit(0)).cast("long").alias("last_trained_rows"))


def retrain_decision(runs: DataFrame, mart_rows: int, model_exists: bool = True,
                     threshold: int = 500) -> DataFrame:
    """Retrain when no model exists or the mart moved by ``threshold`` rows since the last training.

    ``mart_rows`` is the risk mart's current row count; an empty mart is an error.
    """
    if mart_rows <= 0:
        raise ValueError("the late-delivery risk mart is empty")
    delta = F.abs(F.lit(mart_rows) - F.col("last_trained_rows"))
    return last_training(runs).select(
        "dag_id", F.lit(mart_rows).cast("long").alias("mart_rows"), "last_trained_rows",
        delta.cast("long").alias("delta"), (F.lit(not model_exists) | (delta >= threshold)).alias("retrain"))
