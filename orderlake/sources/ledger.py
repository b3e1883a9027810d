"""The load ledger: which batches are confirmed, in what order, and file status.

A batch is confirmed when the ledger has at least one SUCCESS row for it.
Rows of batches that only failed (partial loads) are never read downstream.
Ledger order, used by every multi-batch merge, is the batch's earliest SUCCESS
``start_ts``, ties by ``batch_id``; its effective date is the UTC date of that
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.dedup import keep_one
from orderlake.schemas import RAW_FIELDS
from orderlake.sources.tables import read_table

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def confirmed_batches(ledger: DataFrame) -> DataFrame:
    """One row per confirmed batch: ``batch_id, first_success_ts, effective_date, batch_seq``.

    ``batch_seq`` numbers batches 1.. in ledger order. The ledger has one row
    per load attempt, so this window runs over the batch list, not over data.
    """
    ok = ledger.where(F.col("status") == SUCCESS).groupBy("batch_id").agg(
        F.min("start_ts").alias("first_success_ts"))
    return ok.select(
        "batch_id",
        "first_success_ts",
        utc_date(F.col("first_success_ts")).alias("effective_date"),
        F.row_number().over(Window.orderBy(F.col("first_success_ts").asc_nulls_first(),
                                           F.col("batch_id"))).alias("batch_seq"),
    )


def confirmed_raw_lines(raw: DataFrame, ledger: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Landed order lines of confirmed batches only, unchanged and not de-duplicated."""
    ok_ids = ledger.where(F.col("status") == SUCCESS).select(F.col("batch_id").alias("load_batch_id")).distinct()
    lines = raw.join(ok_ids, on="load_batch_id", how="left_semi")
    if batch_id is not None:
        lines = lines.where(F.col("load_batch_id") == batch_id)
        if lines.limit(1).count() == 0:
            raise ValueError(f"batch {batch_id!r} is not confirmed or has no landed rows")
    return lines.select(*RAW_FIELDS)


def read_confirmed_raw_lines(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    return confirmed_raw_lines(read_table(spark, data_dir, "order_lines_raw"),
                               read_table(spark, data_dir, "load_ledger"), batch_id)


def latest_good_batch(ledger: DataFrame) -> DataFrame:
    """Per source file, the newest SUCCESS batch (latest start_ts, then batch_id, then id)."""
    ok = ledger.where(F.col("status") == SUCCESS)
    successes = ok.groupBy("source_file").agg(F.count(F.lit(1)).alias("successes"))
    newest = keep_one(ok, ["source_file"], [F.col("start_ts").desc_nulls_last(),
                                            F.col("batch_id").desc(), F.col("id").desc()])
    return newest.join(successes, "source_file").select(
        "source_file", "batch_id", "rows_loaded", "start_ts", "successes")


def newest_success_batch(ledger: DataFrame) -> DataFrame:
    """The single SUCCESS row with the latest start_ts (ties by larger batch_id)."""
    ok = ledger.where(F.col("status") == SUCCESS).withColumn("_all", F.lit(1))
    return keep_one(ok, ["_all"], [F.col("start_ts").desc_nulls_last(), F.col("batch_id").desc()]).drop("_all")


def pending_feed_files(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing files with no SUCCESS load of the same name, with their attempt history."""
    ok_names = ledger.where(F.col("status") == SUCCESS).select(F.col("source_file").alias("file_name"))
    pending = landing.select("file_name", "size_bytes", "arrived_at").join(ok_names, "file_name", "left_anti")
    attempts = ledger.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "error_message"),
                 F.struct(F.col("start_ts"), F.col("id"))).alias("_last"))
    return pending.join(attempts, "file_name", "left").select(
        "file_name", "size_bytes", "arrived_at",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.error_message").alias("last_error"))


def load_ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per source file: attempts, successes, failures, last status and last success rows."""
    # NULL start_ts sorts first: order by (start_ts is not null, start_ts, id).
    order = F.struct(F.col("start_ts").isNotNull(), F.col("start_ts"), F.col("id"))
    return ledger.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == SUCCESS).alias("successes"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.max_by("status", order).alias("last_status"),
        F.max_by(F.when(F.col("status") == SUCCESS, F.col("rows_loaded")),
                 F.when(F.col("status") == SUCCESS, order)).alias("last_success_rows"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).cast("long").alias("total_seconds"),
    )
